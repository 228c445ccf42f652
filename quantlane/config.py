"""Default parameters of the signal engine.

Every operator takes these as keyword arguments; the values here are the
defaults the engine was specified with.
"""

from __future__ import annotations

# Exchange calendar.
EXCHANGE_ZONE = "Asia/Kolkata"
SESSION_OPEN = "09:15:00"
SESSION_CLOSE = "15:30:00"
BAR_MINUTES = 5
BARS_PER_SESSION = 75
LOOKBACK_DAYS = 60

# Indicator parameters.
ATR_ALPHA = 1.0 / 14.0
RSI_ALPHA = 1.0 / 14.0
EMA_FAST_SPAN = 12
EMA_SLOW_SPAN = 75
ROLLING_WINDOW = 20
OBV_SLOPE_LAG = 5
FORWARD_BARS = 3
EPSILON = 1e-8

# Model inputs, in the order the classifier sees them.
FEATURE_COLUMNS = (
    "log_return",
    "atr_14",
    "rsi_14",
    "vix_level",
    "vix_change",
    "squeeze_factor",
    "obv_slope",
    "dist_to_vwap",
    "trend_alignment",
)

# Train / purge / test split.
TRAIN_FRACTION = 0.85
PURGE_ROWS = 3

# Boosted-tree classifier.
BOOST_ROUNDS = 200
BOOST_LEARNING_RATE = 0.015
BOOST_L2 = 20.0
BOOST_MAX_DEPTH = 4
BOOST_MIN_LEAF = 20
BOOST_MAX_BINS = 255

# Signal gates.
NOISE_LOW = 0.46
NOISE_HIGH = 0.54

# Realised volatility.
VOL_WINDOW = 200
ANNUALISATION = 252 * 75

# Option pricing.
TIME_TO_EXPIRY = 3.0 / 365.0
RISK_FREE_RATE = 0.065
PRICE_FLOOR = 2.0

# Position sizing and fees (Indian index/equity options).
TARGET_NET_PROFIT = 2000.0
TARGET_MOVE = 0.10
STOP_FACTOR = 0.85
MAX_LOTS = 500
DEFAULT_LOT_SIZE = 25
BROKERAGE = 40.0
STT_RATE = 0.0015          # on sell turnover
EXCHANGE_RATE = 0.0003503  # on total turnover
REGULATOR_RATE = 0.000001  # on total turnover
STAMP_RATE = 0.00003       # on buy turnover
GST_RATE = 0.18            # on brokerage + exchange + regulator fees

# Strike steps by spot price for instruments without a fixed step:
# 100 above 2000, 50 above 1000, else 10.
STRIKE_STEP_TIERS = ((2000.0, 100), (1000.0, 50))
STRIKE_STEP_FLOOR = 10

# Display-name suffix removed from exchange tickers.
TICKER_SUFFIX = ".NS"

# Index prefix: symbols starting with it are market indices.
INDEX_PREFIX = "^"

# Lateness rule for streamed trade prints: a print is dropped when it
# arrives more than this many minutes after its bar window closes.
TICK_LATENESS_MINUTES = 10

# Largest right side, in rows, the as-of join broadcasts.
MAX_BROADCAST_ROWS = 2_000_000
