"""martlet: KPI marts, funnels and segment diagnostics over web-analytics shop events.

Every operator is a DataFrame -> DataFrame transformation built from Spark's own
functions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
