"""Generated explanations: send each prompt to a caller-supplied completion function.

The function runs on the executors, inside ``mapInPandas``, so concurrency
is bounded by the number of partitions.  Each call has a timeout.  A failure
or a reply that is not text gives a null explanation with an error message,
and the job still succeeds.  Completion is random and retried tasks call it
again, so write the result to a table rather than recomputing it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from queue import Empty, SimpleQueue
from threading import Thread

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Request settings used for explanation prompts.
MAX_TOKENS = 500
TEMPERATURE = 0.7


def text_of_reply(send: Callable[..., str]) -> Callable[..., str]:
    """A completion function from one that returns the JSON body of a reply: its first choice's text."""

    def complete(prompt: str, **settings) -> str:
        return json.loads(send(prompt, **settings))["choices"][0]["text"]

    return complete


def _call(complete: Callable, prompt: str, timeout_s: float, max_tokens: int, temperature: float):
    replies: SimpleQueue = SimpleQueue()

    def ask() -> None:
        try:
            replies.put((complete(prompt, max_tokens=max_tokens, temperature=temperature), None))
        except Exception as exc:
            replies.put((None, f"{type(exc).__name__}: {exc}"))

    # A call that outlives its timeout is left behind; as a daemon it does not keep the worker alive.
    Thread(target=ask, daemon=True).start()
    try:
        reply, error = replies.get(timeout=timeout_s)
    except Empty:
        return None, f"timed out after {timeout_s} s"
    if error:
        return None, error
    if not isinstance(reply, str):
        return None, f"reply is not text: {type(reply).__name__}"
    return reply.strip(), None


def generate_explanations(prompts: DataFrame, complete: Callable[..., str], prompt_column: str = "prompt",
                          timeout_s: float = 60.0, max_tokens: int = MAX_TOKENS,
                          temperature: float = TEMPERATURE) -> DataFrame:
    """Adds ``explanation`` (the trimmed reply, or null) and ``error`` to every prompt row.

    ``complete(prompt, max_tokens=..., temperature=...)`` returns the
    completion text; it must be picklable so it can run on executors.
    """
    schema = StructType(list(prompts.schema.fields) + [StructField("explanation", StringType()),
                                                       StructField("error", StringType())])

    def run(batches):
        for pdf in batches:
            results = [_call(complete, p, timeout_s, max_tokens, temperature) if isinstance(p, str)
                       else (None, "no prompt") for p in pdf[prompt_column]]
            out = pdf.copy()
            out["explanation"] = pd.Series([r[0] for r in results], dtype=object)
            out["error"] = pd.Series([r[1] for r in results], dtype=object)
            yield out

    return prompts.mapInPandas(run, schema)
