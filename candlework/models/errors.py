"""Exceptions raised during model fitting."""


class NotConvergedError(RuntimeError):
    """Raised when a model does not converge within the maximum number of iterations."""

    def __init__(self, model: str, iterations: int) -> None:
        super().__init__(
            f"The {model} did not settle in {iterations} iterations. Raise max_iterations."
        )
