"""Entry points: one function per report or job, taking (spark, tables_folder)."""
