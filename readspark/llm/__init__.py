"""Text corpus preparation for language-model training.

Unless documented otherwise, operators take DataFrames with the columns `doc_id` and `text`.

| Module | Purpose |
| --- | --- |
| `html_text` | Extract visible text from web pages with browser-like layout |
| `warc` | Read web archives and resolve not-modified revisit records |
| `quality` | Apply quality rules, including host-level verdicts |
| `simhash`, `minhash` | Cluster near-duplicates by fingerprint or shingle-set similarity |
| `repeats` | Remove long duplicated passages |
| `decontamination` | Detect benchmark items in training text |
| `pii` | Detect and mask personal data |
| `licenses` | Detect licence texts and notices |
| `language_model` | Compute perplexity under a hierarchical Pitman-Yor model |
| `mixing` | Sample a training mixture from multiple sources |
| `conversation_repair` | Validate conversations and repair them with minimum-cost edits |
| `prefix_trie` | Find shared conversation prefixes and measure the savings from sharing them |

`queries` binds the document operators to a directory of Parquet tables. Nothing else in the library
imports this subpackage.
"""
