"""Generated explanations with stub completion functions: success, failure and bad replies."""

from tabaudit.operators.completion import generate_explanations
from tabaudit.plans import explain


def echo(prompt, max_tokens, temperature):
    # Made-up completion for the test: a fixed reply with surrounding spaces.
    return f"  explained {len(prompt)} chars at t={temperature}  "


def broken(prompt, max_tokens, temperature):
    raise ConnectionError("no server in this test")


def not_text(prompt, max_tokens, temperature):
    return {"choices": []}


def test_success_failure_and_malformed(spark):
    df = spark.createDataFrame([(1, "abc"), (2, None)], "record_id long, prompt string")
    ok = {r.record_id: r for r in generate_explanations(df, echo).collect()}
    assert ok[1].explanation == "explained 3 chars at t=0.7" and ok[1].error is None
    assert ok[2].explanation is None and ok[2].error == "no prompt"
    bad = generate_explanations(df, broken).collect()
    assert all(r.explanation is None for r in bad)
    assert any("ConnectionError" in (r.error or "") for r in bad)
    odd = {r.record_id: r for r in generate_explanations(df, not_text).collect()}
    assert odd[1].explanation is None and "not text" in odd[1].error


def test_a_hung_call_does_not_outlast_its_timeout():
    import time

    from tabaudit.operators.completion import _call

    start = time.monotonic()
    reply, error = _call(lambda prompt, **_: time.sleep(20), "made-up prompt", 0.2, 10, 0.0)
    assert reply is None and "timed out" in error and time.monotonic() - start < 5


def test_answers_are_kept_beside_their_prompts(spark, small_dir):
    rows = explain.generate_explanations(spark, small_dir, key="made-up key").collect()
    lines = [r.prompt.split("\n")[2] for r in rows]
    assert rows and [r.explanation for r in rows] == [None if ": -" in line else line.strip() for line in lines]
