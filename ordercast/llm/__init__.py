"""Preparation of large text corpora for model training.

Each module holds one operator that works on a DataFrame of documents, pages or vectors:

======================  ==========================================================================
toxicity                FTRL-trained logistic model over hashed n-grams, scored on whole texts
repeated_lines          drops long lines that many documents share
jaccard_join            near-copies of documents by shingle similarity
decontamination         word windows of evaluation items found in training text
word_bpe                byte-pair encoding through a table of distinct words, and decoding
repeated_passages       near-duplicate passages inside otherwise different documents
archives                WARC archives with one gzip member per record and an offset index
main_text               article text of web pages
sharding                balanced shards that keep linked documents together
vector_neighbours       near-duplicate embeddings
alignment               groups and id pairs between two tokenizers' cuts of the same texts
centroids               exact clusters of vectors around centroids
exact_duplicates        equal texts, compared in full
======================  ==========================================================================

``jobs`` applies them to tables in a folder. Operators read only the columns they name and return
only their own, so further columns of the input never clash with theirs.
"""
