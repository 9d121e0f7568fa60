"""Shared CLI option definitions and the command registry."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from adtally.maintenance.retention import RETAINED_DAYS
from adtally.operators.bloom import DEFAULT_CAPACITY, DEFAULT_ERROR_RATE
from adtally.operators.smoothing import DEFAULT_ALPHA
from adtally.operators.windows import Windows
from adtally.sources.tables import MAX_BATCH_BYTES
from adtally.streaming.matching import USER_TIMEOUT
from adtally.streaming.runner import DEFAULT_LATENESS, Run

Action = Callable[[SparkSession, Namespace], None]


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _path(help_text: str, required: bool = True) -> dict:
    return {"metavar": "PATH", "required": required, "help": help_text}


def _numeric_option(value_type: type, default: float, help_text: str) -> dict:
    return {"type": value_type, "default": default, "metavar": "N", "help": help_text}


OPTIONS = {
    "kafka": {
        "metavar": "SERVERS",
        "help": "Kafka bootstrap servers, in place of topic folders",
    },
    "impressions": _path("folder of the impression topic", required=False),
    "clicks": _path("folder of the click topic", required=False),
    "from-latest": _flag_option(
        "at the first start, skip what the topic folders already hold"
    ),
    "wall-clock": _flag_option(
        "time records by their arrival and not by their own timestamps"
    ),
    "heartbeat": _flag_option(
        "let the wall clock close windows while both topics are idle"
    ),
    "batch-mb": _numeric_option(
        int, MAX_BATCH_BYTES >> 20, "most of each topic's backlog in one batch"
    ),
    "topic-patience": _numeric_option(
        float, Run.topic_patience, "seconds a silent topic is waited for"
    ),
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": (),
        "help": "the UTC dates to read, such as 2025-03-06; all by default",
    },
    "retained-days": _numeric_option(
        int, RETAINED_DAYS, "days for which raw events are kept"
    ),
    "strict": _flag_option("fail at a malformed record and don't skip it"),
    "history": _path("table of ad events"),
    "signals": _path("table of match signals"),
    "catalog": _path("table of each ad's campaign"),
    "initial": _path(
        "table to start from if the output doesn't exist yet", required=False
    ),
    "data": _path("folder with the input tables"),
    "name": {
        "required": True,
        "help": "the query's name, as the command 'list' shows it",
    },
    "output": _path("folder for the results, and for a live job's checkpoint"),
    "console": _flag_option(
        "print the report lines and don't write them to a text folder"
    ),
    "run-seconds": _numeric_option(
        float, Run.seconds, "seconds until the job stops; 0 for no limit"
    ),
    "trigger": _numeric_option(
        float, Run.trigger, "seconds between looks for new input"
    ),
    "drain": _flag_option("stop as soon as there is no new input"),
    "partitions": _numeric_option(
        int, 0, "state partitions, fixed at the first start; 0 for Spark's"
    ),
    "lateness": _numeric_option(
        float, DEFAULT_LATENESS, "seconds to wait for input that is out of order"
    ),
    "window": _numeric_option(int, Windows.length, "length of a window in seconds"),
    "slide": _numeric_option(int, Windows.slide, "seconds from one window to the next"),
    "alpha": _numeric_option(float, DEFAULT_ALPHA, "smoothing factor, between 0 and 1"),
    "capacity": _numeric_option(
        int, DEFAULT_CAPACITY, "users that the Bloom filter is sized for"
    ),
    "error-rate": _numeric_option(
        float, DEFAULT_ERROR_RATE, "the filter's false matches at capacity"
    ),
    "timeout": _numeric_option(
        int, USER_TIMEOUT, "seconds after which an idle user may be forgotten"
    ),
}


class Command(NamedTuple):
    name: str
    summary: str
    options: tuple[str, ...]
    action: Action


class CommandRegistry(list[Command]):
    def add(self, *options: str) -> Callable[[Action], Action]:
        """Return a decorator that registers a function by name, with its docstring as help text."""

        def register(action: Action) -> Action:
            name = action.__name__.strip("_").replace("_", "-")
            self.append(Command(name, action.__doc__, options, action))
            return action

        return register
