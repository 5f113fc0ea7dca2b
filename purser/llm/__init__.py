"""Operators that turn a document table into training data for language models.

A document table has a bigint ``doc_id`` and a string ``text``. Unless documented otherwise, null
text is treated as empty, empty input produces empty output, other columns pass through, and output
columns overwrite input columns of the same name.

==================  ====================================================================
``quality``         Filter low-quality documents with fixed and learned threshold rules
``line_dedup``      Deduplicate lines across documents and incremental batches
``simhash``         Cluster near-duplicates by fingerprint Hamming distance
``pii``             Detect and redact personally identifiable information
``kneser_ney``      Train an n-gram language model and measure perplexity
``mixing``          Upsample or downsample sources to meet target weights
``sharding``        Shard documents along a Hilbert curve to enable data skipping
``packing``         Pack token ids into fixed-length sequences
``token_files``     Store token ids in seekable, compressed files
``neighbours``      Run maximum inner product search over embeddings
==================  ====================================================================

``cli`` exposes each operator as a command, and ``queries`` applies each to a whole data directory.
"""
