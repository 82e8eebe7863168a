"""Training-data preparation for language models, as Spark jobs.

Each module holds one operator over a table of documents (or vectors):
removing copies, near copies and repeated passages, scoring quality, scanning
for licenses, counting tokens, mixing sources and packing sequences.
``jobs`` applies them to the tables of a folder.
"""
