"""Building blocks of the reference SQL kept beside each job.

The reference SQL states, in plain SQL over tables registered under their
role names, what a job must return; the test suite runs it in DuckDB and
compares. Strict dates: only eight digits forming a real date.
"""

from __future__ import annotations


def strict_date_sql(column: str) -> str:
    """DuckDB expression: the date of a YYYYMMDD text, or NULL."""
    return (f"(CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') "
            f"THEN try_strptime({column}, '%Y%m%d')::DATE END)")


def box_sql(lon_min: float, lat_min: float, lon_max: float, lat_max: float) -> str:
    """DuckDB predicate: stop coordinates inside a box, edges inclusive, NaN never."""
    return (f"stop_lat BETWEEN {lat_min} AND {lat_max} AND stop_lon BETWEEN {lon_min} AND {lon_max} "
            f"AND NOT isnan(stop_lat) AND NOT isnan(stop_lon)")


def window_services_sql(start_iso: str, end_iso: str) -> str:
    """DuckDB query: distinct service ids active in a window (containment or exception)."""
    return (
        f"SELECT service_id FROM calendar WHERE service_id IS NOT NULL "
        f"AND {strict_date_sql('start_date')} >= DATE '{start_iso}' "
        f"AND {strict_date_sql('end_date')} <= DATE '{end_iso}' "
        f"UNION SELECT service_id FROM calendar_dates WHERE service_id IS NOT NULL "
        f"AND {strict_date_sql('date')} BETWEEN DATE '{start_iso}' AND DATE '{end_iso}'"
    )
