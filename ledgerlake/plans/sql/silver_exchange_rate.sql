SELECT id, from_currency, to_currency, rate, effective_date, is_deleted FROM latest_exchange_rate
