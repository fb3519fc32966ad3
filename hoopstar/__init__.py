"""PySpark ETL from raw basketball files to a validated star schema, profiles and team rankings.

Each layer depends only on those listed before it:

* ``runtime``: sessions, directories, scratch space and threads;
* ``functions``: column expressions;
* ``operators``: domain-independent DataFrame transformations;
* ``sources``: readers, writers and table storage;
* ``plans`` and ``models``: DataFrame transformations for league tables, checks and analyses;
* ``jobs`` and ``streaming``: jobs that read an input directory and update an output directory;
* ``queries``: every result exposed as a function of a session and a data directory.
"""

__version__ = "0.1.0"
