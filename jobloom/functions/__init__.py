"""Column expressions shared by all jobs. Each one runs inside the JVM."""
