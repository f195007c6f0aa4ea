from contextlib import contextmanager

import pytest

from millrace.plans.reuse import shared


@pytest.fixture
def held_rows(monkeypatch):
    """Provide a spy factory that returns a live list of row counts, one per DataFrame the given module caches."""

    def spy_on_cache(module_name):
        row_counts = []

        @contextmanager
        def cache_and_count(df, **options):
            with shared(df, **options):
                yield df
                row_counts.append(df.count())

        monkeypatch.setattr(f"{module_name}.shared", cache_and_count)
        return row_counts

    return spy_on_cache
