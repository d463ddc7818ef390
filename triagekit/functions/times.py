"""Reading times that senders wrote as text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def read_utc_time(c: Column, *forms: str) -> Column:
    """The text as a UTC timestamp if it is a real time in one of the forms, else null.

    A form such as ``dd/MM/yyyy HH:mm`` names fixed places: each of its letters y, M, d, H, m and s stands
    for one ASCII digit, anything else for itself, and parts it lacks are zero. So a text is matched once
    per form and its parts are taken by position.
    """
    def read(form: str) -> Column:
        def part(letters: str) -> Column:
            at = form.find(letters)
            return F.lit(0) if at < 0 else F.substring(c, at + 1, len(letters)).try_cast("int")

        shape = re.sub("[yMdHms]", "[0-9]", form)
        real = c.rlike(f"\\A{shape}\\z") & (part("yyyy") > 0) & (part("ss") < 60)
        return F.when(real, F.try_make_timestamp(part("yyyy"), part("MM"), part("dd"), part("HH"), part("mm"),
                                                 part("ss").cast("decimal(16,6)"), F.lit("UTC")))

    return F.coalesce(*[read(form) for form in forms])
