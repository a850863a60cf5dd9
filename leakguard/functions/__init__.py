"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""
