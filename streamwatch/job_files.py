"""TOML job files that specify a job and its inputs, outputs and options.

The tables under ``inputs`` and ``outputs``, and the keys under ``options``, are named after the
parameters of the job's function. ``run`` holds the ``RunConfig`` fields and ``spark`` any session
settings. ``examples/`` has a file for each of the main jobs.
"""

from __future__ import annotations

import inspect
import os
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from streamwatch.catalog import JOBS, REPORTS, SOURCES
from streamwatch.jobs.order_intake import order_events
from streamwatch.sources import Loader
from streamwatch.streaming.runs import RunConfig, StopCondition
from streamwatch.streaming.sinks import ConsoleSink, FormatSink, Sink, KafkaSink
from streamwatch.streaming.tables import AppendTable, SnapshotTable

Settings = Mapping[str, Any]
Choice = TypeVar("Choice")

_VARIABLE = re.compile(r"\$\{(\w+)\}")


class SettingsError(ValueError):
    """Raised when the configuration refers to something unknown or omits a required value."""


def resolve_choice(
    choices: Mapping[str, Choice], name: str | None, label: str
) -> Choice:
    """Look up a choice by name, or raise a ``SettingsError`` listing the valid names."""
    if name not in choices:
        raise SettingsError(
            f"unknown {label} {name!r}; choose from {', '.join(choices)}"
        )
    return choices[name]


@dataclass(frozen=True, repr=False)
class JobFile:
    """A parsed job file. It may contain credentials, so its fields are omitted from ``repr``."""

    job: str
    inputs: Mapping[str, Settings]
    outputs: Mapping[str, Settings]
    options: Settings = field(default_factory=dict)
    run: Settings = field(default_factory=dict)
    spark: Settings = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> JobFile:
        """Load and validate a job file, expanding ``${NAME}`` environment variables in strings."""
        try:
            with open(path, "rb") as file:
                config = _substitute_variables(tomllib.load(file))
        except (OSError, tomllib.TOMLDecodeError) as exc:
            raise SettingsError(f"cannot read {path}: {exc}") from exc
        job_file = _bind_arguments(cls, path, **config)()
        job_file._check()
        return job_file

    def execute(self, spark: SparkSession) -> None:
        """Write a report to its sink, or run a streaming job until its configured stop condition."""
        # Parameters prefixed with load_ receive the loader itself, so they can reload every batch.
        inputs = {
            name: loader if name.startswith("load_") else loader(spark)
            for name, loader in self._loaders().items()
        }
        result = self._job(inputs)()
        if self.job in REPORTS:
            self._output("sink").put(result)
        else:
            result.wait()

    def _check(self) -> None:
        """Validate the configuration before any cluster resources are requested."""
        resolve_choice(JOBS | REPORTS, self.job, "job")
        self._job(self._loaders())
        self._output("sink")

    def _job(self, inputs: Mapping[str, Any]) -> Callable[[], Any]:
        kwargs = {**self.options, **inputs}
        if self.job in REPORTS:
            return _bind_arguments(REPORTS[self.job], self.job, **kwargs)
        kwargs |= {name: self._output(name) for name in self.outputs} | {
            "run": self._run()
        }
        return _bind_arguments(JOBS[self.job].start, self.job, **kwargs)

    def _run(self) -> RunConfig:
        spec = {
            "every": JOBS[self.job].every,
            "until": StopCondition.STOPPED.value,
            **self.run,
        }
        spec["until"] = resolve_choice(
            {condition.value: condition for condition in StopCondition},
            spec["until"],
            "end",
        )
        return _bind_arguments(RunConfig, "run", **spec)()

    def _loaders(self) -> dict[str, Loader]:
        return {
            name: _build_loader(f"inputs.{name}", **spec)
            for name, spec in self.inputs.items()
        }

    def _output(self, name: str) -> Sink:
        if self.job in REPORTS:
            table_factory = SnapshotTable
        else:
            table_factory = JOBS[self.job].table if name == "sink" else AppendTable
        sinks = {
            "console": ConsoleSink,
            "topic": KafkaSink,
            "format": FormatSink,
            "table": table_factory,
        }
        spec = dict(self.outputs.get(name, {}))
        return _bind_arguments(
            resolve_choice(sinks, spec.pop("kind", None), "output"),
            f"outputs.{name}",
            **spec,
        )()


def _build_loader(
    place: str, /, kind: str | None = None, decode_orders: bool = False, **kwargs: Any
) -> Loader:
    source = resolve_choice(SOURCES, kind, "source")
    _bind_arguments(source, place, None, **kwargs)

    def load(spark: SparkSession) -> DataFrame:
        df = source(spark, **kwargs)
        return order_events(df) if decode_orders else df

    return load


def _bind_arguments(
    function: Callable[..., Any], place: str, /, *args: Any, **kwargs: Any
) -> partial:
    """Validate the arguments against the function's signature and return a ``partial``."""
    try:
        inspect.signature(function).bind(*args, **kwargs)
    except TypeError as exc:
        raise SettingsError(f"{place}: {exc}") from exc
    return partial(function, *args, **kwargs)


def _substitute_variables(value: Any) -> Any:
    def resolve_env_var(match: re.Match[str]) -> str:
        if match[1] not in os.environ:
            raise SettingsError(f"the environment variable {match[1]} is not set")
        return os.environ[match[1]]

    if isinstance(value, dict):
        return {key: _substitute_variables(item) for key, item in value.items()}
    return _VARIABLE.sub(resolve_env_var, value) if isinstance(value, str) else value
