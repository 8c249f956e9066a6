"""The five gold marts."""

MARTS: dict[str,] = {mart.name: mart for mart in ()}

# Columns required from the large tables that are shared by multiple marts.
SHARED_COLUMNS = {
    "account": ["id", "owner_id", "branch_id", "currency_code", "balance"],
    "transfer": [
        *("from_account_id", "merchant_id", "channel_id"),
        *("txn_time", "amount", "currency_code", "status"),
    ],
}
