"""Reports on container text logs: log levels, errors, stack traces and search."""
