"""Helpers for inspecting the physical plans of DataFrames and of operators' intermediate writes."""

import io
import re
from contextlib import ExitStack, contextmanager, redirect_stdout
from threading import Lock
from unittest import mock

from pyspark.sql import DataFrameWriter

_STDOUT_LOCK = Lock()


def plan_text(df) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_shuffle_types(plan: str) -> list[str]:
    """Return the partitioning type of each shuffle in the plan: 'hash' or 'range'."""
    return re.findall(r"Exchange (\w+)partitioning", plan)


@contextmanager
def written_plans():
    """Capture the output path and physical plan of every `parquet` or `save` write."""
    plans = []

    def wrap_write(write):
        def wrapper(writer, path, *args, **kwargs):
            plans.append((path, plan_text(writer._df)))
            return write(writer, path, *args, **kwargs)

        return wrapper

    with ExitStack() as stack:
        for method in ("parquet", "save"):
            stack.enter_context(
                mock.patch.object(
                    DataFrameWriter,
                    method,
                    wrap_write(getattr(DataFrameWriter, method)),
                )
            )
        yield plans
