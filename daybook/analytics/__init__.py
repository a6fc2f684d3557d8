"""Analytics on the stored bars for backtesting and research."""
