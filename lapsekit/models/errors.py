"""Exceptions raised during model fitting."""


class ConvergenceError(RuntimeError):
    """A fit reached its step limit without converging. Its parameters would be arbitrary, so none are returned."""

    def __init__(self, model: str, steps: int):
        super().__init__(f"{model} has not converged after {steps} steps")
