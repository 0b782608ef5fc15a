"""Text corpus preprocessing for language model training.

* Filtering: ``language_id``, ``line_dedup``, ``simhash``, ``decontamination``, ``secret_scan``.
* Scoring and search: ``language_model``, ``neighbours``.
* Input and output: ``warc``, ``derivatives``, ``token_files``, ``packing``.

``queries`` applies each operator to a directory of tables. Nothing else in ``labqc`` depends on
this package.
"""
