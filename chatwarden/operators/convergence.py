"""Convergence checks. Iterative methods stop on a tolerance and raise at their iteration limit."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative method reaches its iteration limit without converging."""


def require_convergence(method: str, iterations: int, max_iterations: int) -> None:
    """Raise `ConvergenceError` if `iterations` has reached `max_iterations`."""
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"{method} did not converge within {max_iterations} iterations"
        )
