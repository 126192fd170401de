"""The jobs: each takes (spark, root folder of the tables, parameters...) and
returns a DataFrame; writers for the same rows live in ``logtide.sinks`` and
streaming entry points in ``logtide.streaming``."""
