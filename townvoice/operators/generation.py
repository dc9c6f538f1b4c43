"""Calling a generator for every row of a prompt table."""

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, when

from townvoice.models.generators import Complete, Generator, Prompt
from townvoice.operators.distribution import spread

_RESULT_TYPE = pa.struct([("answer", pa.string()), ("error", pa.string())])


def _complete_with_retries(
    generator: Generator, complete: Complete, fields: dict | None
) -> dict:
    if fields is None:
        return {}
    error = "no attempt was allowed"
    for attempt in range(generator.attempts):
        if attempt:
            time.sleep(generator.first_pause * 2 ** (attempt - 1))
        try:
            answer = (complete(Prompt(**fields)) or "").strip()
        except PermissionError:
            raise
        except Exception as failure:
            error = f"{type(failure).__name__}: {failure}"
        else:
            if answer:
                return {"answer": answer}
            error = "the reply was empty"
    return {"error": error}


def generate_answers(
    prompts: DataFrame, generator: Generator, fixed_reply: str | None = None
) -> DataFrame:
    """Add each prompt's ``answer``, or the ``error`` of its last attempt if all of them failed.

    Rows with a value in the column `fixed_reply` get that as their answer and cost no call. Every
    action on the result calls the generator again; `townvoice.jobs.answers.Answerer` doesn't.
    """

    @arrow_udf("answer string, error string")
    def generate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        answer = partial(_complete_with_retries, generator, generator.load())
        with ThreadPoolExecutor(generator.concurrency) as callers:
            for batch in batches:
                yield pa.array(callers.map(answer, batch.to_pylist()), _RESULT_TYPE)

    fixed = col(fixed_reply) if fixed_reply else lit(None)
    outcome = generate.asNondeterministic()(
        when(fixed.isNull(), struct(*Prompt._fields))
    )
    dealt = (
        prompts.repartition(generator.max_tasks)
        if generator.max_tasks
        else spread(prompts)
    )
    return dealt.withColumn("outcome", outcome).select(
        *prompts.columns,
        coalesce(fixed, "outcome.answer").alias("answer"),
        "outcome.error",
    )
