"""Corpus preparation for language-model training: one module per operator.

* ``line_runs``        drop lines that many documents share, with levelled runs of line hashes
* ``mixing``           repeat documents so that sources reach target weights
* ``spot_signatures``  document fingerprints from word chains that follow common words
* ``toxicity``         convolutional text classifier
* ``set_join``         near-duplicate documents by a chosen-path join on word shingles
* ``unigram``          subword encoding and decoding by best path over piece scores
* ``inner_product``    exact top-k search by inner product
* ``warc``             web archives with a two-level capture index
* ``token_shards``     fixed-stride training shards in a keyed random order
* ``license_rules``    licences recognised from ordered sentences

Every module holds the operator and the job that applies it to a folder of tables.
"""
