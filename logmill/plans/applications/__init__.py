"""Reports on applications and their jobs, SQL executions, executors and configuration."""
