"""Column names of the price, raw and feature tables."""

# The six numeric values of a daily bar, in file order.
VALUE_COLUMNS = ["open_px", "high_px", "low_px", "close_px", "adj_close", "volume"]

# Columns of the raw (combined) and cleaned price tables.
PRICE_COLUMNS = ["symbol", "security_name", "trade_date", *VALUE_COLUMNS]

# The two rolling features, in the order the model consumes them.
FEATURE_COLUMNS = ["vol_moving_avg", "adj_close_rolling_med"]

# Within a symbol, rows are ordered by trade_date and then by these columns
# (ascending, nulls first) so that repeated dates get a stable order.
TIE_BREAK_COLUMNS = [*VALUE_COLUMNS, "security_name"]

# Columns of the current-bars table built from deliveries.
BAR_COLUMNS = [
    "source_file",
    "symbol",
    "trade_date",
    *VALUE_COLUMNS,
    "delivery_id",
    "line_no",
    "delivered_at",
]
