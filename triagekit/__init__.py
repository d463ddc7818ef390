"""triagekit: Spark-native analytics for emergency-room arrival streams.

The library ingests arrival records (CSV drops and JSON topic messages),
archives them, and computes operational KPIs -- arrivals, admissions,
discharges, mean wait and age, and referrals per department -- as
trailing-window reports, running counters, hourly and daily trends.

Every operator is a function from DataFrame to DataFrame built from Spark's
own column expressions, so the same code serves batch tables and
Structured Streaming.
"""

__version__ = "0.1.0"
