"""The list of jobs that the command line offers. A job's keyword parameters become its options."""

import inspect
from collections.abc import Callable
from functools import wraps

from clicktide.streaming.runner import Run

JOBS: dict[str, Callable] = {}


def batch_job(function: Callable) -> Callable:
    """Offer a function whose first parameter is a session."""
    JOBS[function.__name__] = function
    return function


def stream_job(*fixed: str, by_arrival: bool = False) -> Callable[[Callable], Callable]:
    """Offer a function whose first parameter is a ``Run``.

    ``fixed`` names the parameters that give its saved state its meaning. A restart may not change them.
    ``by_arrival`` says that its results depend on the order of ``seq``.
    """

    def register(function: Callable) -> Callable:
        parameters = inspect.signature(function).parameters
        defaults = {name: parameters[name].default for name in fixed}

        @wraps(function)
        def start(run: Run, **arguments):
            if fixed:
                run.pin(
                    function.__name__,
                    {
                        name: arguments.get(name, default)
                        for name, default in defaults.items()
                    },
                )
            return function(run.in_arrival_order() if by_arrival else run, **arguments)

        JOBS[function.__name__] = start
        return start

    return register
