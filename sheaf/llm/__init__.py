"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and, at its end, the job that
applies it to the tables of a data folder:

    toxicity        factorization machine over hashed terms
    near_duplicates exact Jaccard join of word-shingle sets in prefix trees
    neighbours      nearest vectors from per-shard small-world graphs
    personal_data   semi-Markov random field over candidate spans
    line_dedup      near-duplicate lines by segment index and edit distance
    decontaminate   benchmark passages by suffix arrays
    placement       shards from a permutation-filled lookup table
    pieces          SentencePiece ids through tables of distinct chunks
    credentials     secrets found by one combined automaton
    chat            token-budgeted chat windows with loss masks
    manifest        Merkle tree of a table's rows with a proof for each
    spelling        spelling variants through variable-length grams
    packing         documents packed into training sequences
"""
