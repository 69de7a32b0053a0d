"""Column expressions shared by the reports and the feed jobs (all JVM-side built-ins)."""
