"""Run parameters shared by the jobs when the caller gives none.

A run is pinned to one ``as_of`` instant, so that ages, load stamps and
``days_to_process`` are identical across tables and reruns.
"""

DEFAULT_AS_OF = "2026-07-01 00:00:00"
DEFAULT_JOB = "claims_etl"
