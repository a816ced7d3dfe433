"""Column expressions shared by the dataset jobs (all JVM-side except NFKC)."""
