"""Options that control how a run reads its input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindlebook.functions.clock import has_report_day


@dataclass(frozen=True)
class InputOptions:
    """Read options for the input tables. None of them modifies stored values.

    `loose_codes` matches enterprise codes ignoring case and trailing spaces, as most database collations do.
    `whole_days` extends the end of a day from 23:59:59.000 to midnight. `default_k` is the outlier multiplier used
    when the settings define none; 1.5 is Tukey's standard value. A table found in one of the `overlays` directories,
    such as a repair job's output, takes precedence over the one in the data directory.
    """

    loose_codes: bool = False
    whole_days: bool = False
    default_k: float = 1.5
    overlays: Sequence[str] = ()

    def matched_code(self, code: Column) -> Column:
        """Return `code` as the join key between cycles and enterprises, normalized if `loose_codes` is set."""
        return F.lower(F.rtrim(code)) if self.loose_codes else code

    def has_report_day(self, start_ts: Column) -> Column:
        return start_ts.isNotNull() if self.whole_days else has_report_day(start_ts)


STRICT_OPTIONS = InputOptions()
