"""Run one text job on a corpus directory and write its result as Parquet."""

import argparse
import inspect

from handmill.llm import jobs
from handmill.session import start_session

_JOBS = {
    name: member
    for name, member in inspect.getmembers(jobs, inspect.isfunction)
    if member.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(member).parameters
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="handmill.llm", description=__doc__)
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    options = parser.parse_args()
    _JOBS[options.job](start_session(), options.data).write.parquet(options.output)
