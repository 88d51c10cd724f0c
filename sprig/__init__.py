"""sprig: Spark jobs for the data work around tuning a plant-care chat model.

The library turns crawled pages into a corpus, model completions into
supervised, preference and dialogue records with reproducible splits,
logged rollouts into cleaned, scored and return-annotated transitions and
replay sets, and saved predictions into text-metric reports.  Every job is a
DataFrame-to-DataFrame function; ``sprig.plans`` composes them into whole
jobs that read the input tables from a folder.
"""

__all__ = ["session"]
