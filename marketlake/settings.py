"""Configured values of the trading bot the jobs analyse.

These are the bot's own settings: the pair whitelist, the timeframe, the profit target
and stop, the unfilled-order timeouts, the stake settings, the walk-forward schedule
and the model features. Jobs take them as keyword defaults so a caller can override
any of them.
"""

# Pairs the bot trades.
PAIR_WHITELIST = ("BTC/USDT", "ETH/USDT")

# Candle timeframe.
TIMEFRAME = "1 hour"

# Profit target table (minutes since entry -> ratio) and fixed stop.
MINIMAL_ROI = {0: 0.10}
STOPLOSS = -0.02

# Trade cap and stake settings.
MAX_OPEN_TRADES = 3
TRADABLE_BALANCE_RATIO = 0.99
STAKE_CURRENCY = "USDT"

# Unfilled-order timeouts in minutes.
UNFILLED_TIMEOUT_MINUTES = {"buy": 10, "sell": 10}

# Walk-forward retraining: test step and training window, in days.
WALK_FORWARD_DAYS = 10

# Model features, in the configured order.
FEATURES = ("sentiment_score", "tvl_norm", "funding_rate_z", "oi_change")

# Chain requested by the TVL ingestor.
DEFAULT_CHAINS = ("Ethereum",)

# EMA spans of the opt-in crossover strategy.
FAST_SPAN = 12
SLOW_SPAN = 26
