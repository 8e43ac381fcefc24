"""marketlake: crypto market and on-chain time series as Spark DataFrame jobs.

Landed TVL poll responses become partitioned snapshot tables, exchange trades and
kline downloads become final hourly bars, point-in-time features are joined to the
bars, strategy signals are evaluated and labelled with their outcomes, bot orders are
audited and walk-forward models are trained, all with DataFrames, Structured
Streaming and MLlib. The library analyses data only; it places no orders.
"""

__version__ = "0.1.0"
