"""shelfspark: Spark jobs for a book-distribution programme's statistics.

Partners run sites (schools, libraries, early-learning centres) and report
figures in spreadsheet workbooks. The package turns those reports into tidy
fact tables, resolves the free-text site spellings to registry keys, builds
one master row per site and derives KPIs, rankings, map layers and data
quality reports from it. Every operator takes and returns Spark DataFrames.

Layout:

- ``functions``: column expressions (text cleaning, period labels, numbers).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: jobs that read a folder of source tables and run a report.
- ``sources``: table loaders, CSV and workbook readers, sinks.
- ``streaming``: incremental versions of the per-site jobs.
"""

__version__ = "0.3.1"
