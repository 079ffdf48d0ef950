"""Named reports and runs over a folder of tables, and the jobs behind them."""
