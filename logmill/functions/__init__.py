"""Column expressions for paths, timestamps, numbers and log text. All are evaluated in the JVM."""
