"""Queries over the two datasets.

Every query is a function ``(spark, tables_folder, **parameters) -> DataFrame``
that returns a lazy plan; nothing runs until the caller acts on it.

* ``curated``  - the raw and curated layers every query starts from
* ``menus``    - dishes, prices, menus and pages of the archive
* ``reviews``  - ratings, users, friends, and menus linked to businesses
* ``audits``   - duplicate keys, orphans, purges, per-column profiles
* ``approx``   - sketches and samples
* ``friends``  - the friend graph
* ``models``   - the star classifier and the price model
* ``steps``    - single building blocks over whole tables
"""
