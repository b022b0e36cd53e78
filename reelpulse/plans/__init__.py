"""Plans: whole jobs wired to their inputs and outputs.

Each function takes a session and the folder (or files) holding its inputs and
returns the job's result as a DataFrame; jobs with file outputs also write
them.
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, over tables named as stored.

    These statements are independent formulations used to check the Spark
    jobs on small tables; they are not how the jobs run.
    """
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
