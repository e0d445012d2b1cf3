"""wordshift: measure how the vocabulary of a versioned text corpus changes over time, on Spark.

The package turns revision logs, fetched HTML pages and article text files into
dated article corpora, tokenizes them under four token profiles, counts n-grams and
co-occurring word pairs, and ranks them per year. Every job is a lazy DataFrame plan.

Layout:
    sources/    readers and writers for the input tables and the exported files
    functions/  column expressions: tokenizers, filters, names, dates, HTML extraction
    operators/  DataFrame -> DataFrame building blocks (generators, counts, top-k, graphs)
    plans/      whole jobs: one function per question, taking (spark, data_dir)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
