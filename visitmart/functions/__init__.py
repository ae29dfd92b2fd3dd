"""Column expressions shared by all jobs. Built-in Spark functions only, safe under ANSI mode."""
