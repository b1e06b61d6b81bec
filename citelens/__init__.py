"""citelens: citation analytics on Spark.

Curates nested scholarly work records into ``works`` and ``authorships`` tables, scores every
work against the citations expected for its venue and year, and summarises those scores by
country, institution, author role, team, venue and year.  Every operator is a lazy
``DataFrame -> DataFrame`` function, so jobs compose with ``df.transform`` and Catalyst plans the
whole job at once.
"""

__version__ = "0.1.0"
