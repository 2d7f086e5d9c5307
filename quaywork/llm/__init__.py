"""Operators that turn a text corpus into training data for language models.

| Module         | Purpose                                                            |
| -------------- | ------------------------------------------------------------------ |
| `warc`         | Write web captures as WARC records with deduplicated payloads      |
| `language_id`  | Detect the languages of a document                                 |
| `quality`      | Filter out low-quality documents with heuristics and boosted trees |
| `licenses`     | Detect license texts and notices                                   |
| `pii`          | Detect and redact personal data                                    |
| `exact_dedup`  | Remove exact duplicate documents                                   |
| `line_dedup`   | Deduplicate runs of lines across the corpus                        |
| `jaccard_join` | Cluster near-duplicates by Jaccard similarity of word shingles     |
| `mixing`       | Downsample and upsample sources to target weights                  |
| `packing`      | Tokenize documents and pack them into fixed-length sequences       |

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Character-level operations replace invalid UTF-8 bytes with U+FFFD.
- IDs may be null or duplicated. Every row is still processed, and null IDs sort last.
- Empty input produces an empty result with the usual schema.
- Functions named `with_...` keep all input columns, overwriting any that share an output name.
  Functions that filter or rewrite documents return exactly the input columns, whatever their names.

Intermediate results are checkpointed to the session's `spark.checkpoint.dir`, so losing an executor
only requires rerunning its own tasks.
"""
