"""Error formatting for reports and logs."""

from py4j.protocol import Py4JJavaError


def describe_error(error: Exception) -> str:
    """Return the exception type and the first line of its message, omitting any JVM stack trace."""
    if isinstance(error, Py4JJavaError):
        return error.java_exception.toString().splitlines()[0]
    return f"{type(error).__name__}: {error}".splitlines()[0]
