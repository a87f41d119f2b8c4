"""Column expressions. All of them run in the JVM, except ``text.fold_accents``."""
