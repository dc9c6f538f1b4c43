"""Generators that produce text answers from prompts."""

import json
import math
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen


class Prompt(NamedTuple):
    """A single request to a language model."""

    system_message: str
    user_message: str
    temperature: float
    max_tokens: int


Complete = Callable[[Prompt], str]


@dataclass(frozen=True)
class Generator:
    """An answer generation backend. Cached answers are reused only under the same `name`.

    `load` is called once per task and returns a function that completes one prompt. At most
    `max_tasks` tasks run, each with `concurrency` concurrent calls, which limits the load on the
    service. A failing call is tried up to `attempts` times in total, with exponential backoff
    starting at `first_pause` seconds. A `PermissionError` fails the job, since later calls would
    also fail. Jobs checkpoint their results roughly every `save_every` prompts.
    """

    name: str
    load: Callable[[], Complete]
    max_tasks: int | None = None
    concurrency: int = 1
    attempts: int = 3
    first_pause: float = 1.0
    save_every: float = 20_000


_MESSAGE = re.compile(
    r"USER QUESTION:\n(.*?)\n\nRETRIEVED [^\n]* INFORMATION:\n(.*)", re.DOTALL
)
_HEADING = re.compile(r"(?:\A|─\n\n)((?:REVIEW|BUSINESS PROFILE) \d+)\n")
_NAME_OR_RATING = re.compile(r"^(?:Business|Name|Rating): (.*)", re.MULTILINE)
_SENTENCE = re.compile(r"[^\s─].*?(?:[.!?](?=\s)|$)", re.MULTILINE)


def _word_set(text: str) -> set[str]:
    return set(re.findall(r"\w{4,}", text.lower()))


def _truncate_to_budget(lines: list[str], budget: int) -> list[str]:
    """Truncate the longest lines so that the total word count is at most `budget`."""
    words_by_line = [line.split(" ") for line in lines]
    for i, words in enumerate(sorted(words_by_line, key=len)):
        del words[math.ceil(budget / (len(words_by_line) - i)) :]
        budget -= len(words)
    return [" ".join(words) for words in words_by_line if words]


def _extractive_answer(prompt: Prompt) -> str:
    question, context = _MESSAGE.match(prompt.user_message).groups()
    question_words = _word_set(question)
    _, *sections = _HEADING.split(context)
    lines = []
    for heading, block in zip(sections[::2], sections[1::2], strict=True):
        metadata, _, document = block.partition("\n\n")
        source = ", ".join(_NAME_OR_RATING.findall(metadata))
        sentences = _SENTENCE.findall(document.split("\nContent:", 1)[-1])
        best_match = max(
            sentences,
            key=lambda text: len(question_words & _word_set(text)),
            default="",
        )
        lines.append(f"- {heading} ({source}): {best_match}")
    return "\n".join(_truncate_to_budget(lines or [context], prompt.max_tokens))


def extractive_generator() -> Generator:
    """Create the default offline generator, which quotes each source's most relevant sentence.

    It is deterministic, purely extractive, and cheap enough not to need checkpointing.
    """
    return Generator(
        "extractive", lambda: _extractive_answer, attempts=1, save_every=math.inf
    )


def hosted_generator(
    url: str,
    model: str,
    api_key_env_var: str,
    *,
    max_tasks: int = 8,
    concurrency: int = 8,
    timeout: float = 60.0,
    send: Callable = urlopen,
) -> Generator:
    """Create a generator that calls the chat completions endpoint at `url`.

    Executors read the API key from the environment variable named by `api_key_env_var`, so it
    never appears in a query plan or log.
    """

    def load() -> Complete:
        api_key = os.environ.get(api_key_env_var)
        if not api_key:
            raise PermissionError(f"{api_key_env_var} is not set on the executors")
        headers = {
            "Authorization": f"Bearer {api_key}",
            "Content-Type": "application/json",
        }

        def complete(prompt: Prompt) -> str:
            messages = {"system": prompt.system_message, "user": prompt.user_message}
            body = {
                "model": model,
                "messages": [
                    {"role": role, "content": text} for role, text in messages.items()
                ],
                "temperature": prompt.temperature,
                "max_tokens": prompt.max_tokens,
            }
            request = Request(url, json.dumps(body).encode(), headers)
            try:
                with send(request, timeout=timeout) as response:
                    return json.load(response)["choices"][0]["message"]["content"]
            except HTTPError as error:
                if error.code in (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN):
                    raise PermissionError(
                        f"{url} refused the key in {api_key_env_var}"
                    ) from error
                raise

        return complete

    return Generator(model, load, max_tasks, concurrency, attempts=5)
