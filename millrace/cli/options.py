"""Command-line options generated from a job's signature, so that the two stay in sync."""

import re
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction
from collections.abc import Callable, Sequence
from datetime import timedelta
from inspect import Parameter, signature
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from millrace.storage.object_store import Bucket

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``2s``, ``30m``, ``1.5h`` or ``7d``."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is not a number followed by s, m, h or d")
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def setting(text: str) -> tuple[str, str]:
    """Parse ``key=value`` into a ``(key, value)`` tuple."""
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError(f"{text!r} is not of the form key=value")
    return key, value


def parameter_types(job: Callable) -> dict[str, type]:
    """Map each job parameter to its annotated type, unwrapping ``X | None`` to ``X``."""
    type_hints = {
        name: parameter.annotation
        for name, parameter in signature(job).parameters.items()
    }
    return {
        name: get_args(hint)[0] if NoneType in get_args(hint) else hint
        for name, hint in type_hints.items()
    }


def add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add an option for each parameter of ``job``. Parameters without a default are required."""
    for name, param_type in parameter_types(job).items():
        if param_type in (SparkSession, Bucket):
            continue
        default = signature(job).parameters[name].default
        optional_kwargs = {"default": default, "help": "default: %(default)s"}
        kwargs = {"required": True} if default is Parameter.empty else optional_kwargs
        parser.add_argument(
            f"--{name.replace('_', '-')}", **kwargs, **_get_argument_kwargs(param_type)
        )


def _get_argument_kwargs(param_type: type) -> dict:
    if get_origin(param_type) is Literal:
        return {"choices": get_args(param_type)}
    if get_origin(param_type) is Sequence:
        return {"nargs": "+", **_get_argument_kwargs(*get_args(param_type))}
    kwargs_by_type = {
        DataFrame: {"metavar": "PARQUET_URI"},
        timedelta: {"type": duration, "metavar": "DURATION"},
        bool: {"action": BooleanOptionalAction},
    }
    return kwargs_by_type.get(param_type, {"type": param_type})
