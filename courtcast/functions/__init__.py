"""Column expressions: every function returns a JVM-side ``Column``, never a Python UDF."""

from courtcast.functions.columns import (
    canonical_name,
    is_missing,
    is_present,
    parse_game_date,
    season_start_year,
    whole_number,
)

__all__ = ["canonical_name", "is_missing", "is_present", "parse_game_date", "season_start_year",
           "whole_number"]
