"""The command line of the corpus jobs: ``python -m reeltone.llm <job> --input <folder> [--output <folder>]``."""

import inspect

from reeltone.cli import main
from reeltone.llm import jobs

if __name__ == "__main__":
    functions = inspect.getmembers(jobs, inspect.isfunction)
    own = {
        name: function
        for name, function in functions
        if function.__module__ == jobs.__name__
    }
    main(program="python -m reeltone.llm", jobs=own)
