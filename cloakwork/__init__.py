"""cloakwork: rule-driven masking of personal data in Spark tables.

Small configuration tables say which client owns a table and which masking rule
applies to which column.  cloakwork turns them into ordinary Spark column
expressions (substitute, nullify, letter shift, Base64, digest, keyed token),
applies them to whole tables, checks rules before anything is written, keeps a
versioned audit log of masking runs, annotates rows that fail validation, and
offers the supporting table operations a masking team needs (routing, row
numbering, positional joins, transposition, value swapping, streaming intake).

Subpackages:

* ``functions``  -- Column -> Column masks, usable in any projection, and the same
                    masks as temporary SQL functions (``functions.sql``).
* ``sources``    -- table readers, configuration loaders, CSV intake.
* ``operators``  -- DataFrame -> DataFrame building blocks (rules, routing,
                    validation, audit change tables, reshaping, claims analytics).
* ``plans``      -- end-to-end jobs over a folder of tables, each a function of
                    ``(spark, data_dir, **params)`` returning a DataFrame.
* ``streaming``  -- Structured Streaming versions of the intake jobs.
"""

__version__ = "0.1.0"
