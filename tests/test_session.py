from functools import partial
from time import sleep

import pytest

from millrace.session import run_concurrently, temporary_settings


def test_temporary_settings_are_restored_after_error(strained):
    strained.conf.set("test.kept", "before")
    with pytest.raises(KeyError), temporary_settings(
        strained, {"test.kept": "during", "test.added": "during"}
    ):
        raise KeyError
    assert (strained.conf.get("test.kept"), strained.conf.get("test.added", None)) == (
        "before",
        None,
    )


def test_temporary_settings_are_thread_safe(strained):
    def set_and_read_setting(value):
        with temporary_settings(strained, {"test.value": value}):
            sleep(0.05)
            return strained.conf.get("test.value")

    assert run_concurrently(
        strained, *[partial(set_and_read_setting, value) for value in "abcd"]
    ) == list("abcd")
    assert strained.conf.get("test.value", None) is None


def test_run_concurrently_propagates_errors(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
