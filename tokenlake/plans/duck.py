"""DuckDB statements of the same results as the Spark jobs, used to cross-check them.

The statements run over the same parquet tables registered as views under
their names. They state each result independently of the Spark code: the
256-bit arithmetic uses DuckDB's arbitrary-precision BIGNUM, the rollback
rule is a NOT EXISTS over the signals, and "last landed wins" is a QUALIFY.
"""

from __future__ import annotations

ZERO = "'0x" + "0" * 40 + "'"
_E16 = "10000000000000000::UHUGEINT"
_E32 = "100000000000000000000000000000000::UHUGEINT"
# 2**128 in base 10**16 digits, lowest first.
_TWO128 = (4607431768211456, 6692093846346337, 3402823)


def uint256(word: str) -> str:
    """BIGNUM of a 64-hex-digit word: hi * 2**128 + lo, products of 16-digit pieces placed by text."""
    hi = f"('0x' || substr({word}, 1, 32))::UHUGEINT"
    lo = f"('0x' || substr({word}, 33, 32))::UHUGEINT"
    h = [f"({hi} % {_E16})", f"(({hi} // {_E16}) % {_E16})", f"({hi} // {_E32})"]
    terms = [f"{lo}::BIGNUM"]
    for i, hp in enumerate(h):
        for j, c in enumerate(_TWO128):
            zeros = f" || repeat('0', {16 * (i + j)})" if i + j else ""
            terms.append(f"(({hp} * {c}::UHUGEINT)::VARCHAR{zeros})::BIGNUM")
    return "(" + " + ".join(terms) + ")"


def addr(expr: str) -> str:
    return f"('0x' || lower(substr({expr}, 27, 40)))"


def word(i: int) -> str:
    return f"substr(data, {3 + 64 * i}, 64)"


def ts(epoch: str) -> str:
    return f"make_timestamp(({epoch})::BIGINT * 1000000)"


SPEC_CTE = """spec AS (
  SELECT event_name, topic0,
         len(list_filter(params, lambda p: p.indexed)) AS n_idx,
         len(list_filter(params, lambda p: NOT p.indexed)) AS n_data
  FROM event_specs)"""

VALID_CONDITION = """len(topics) = 1 + n_idx
    AND list_bool_and(list_transform(topics, lambda t: coalesce(regexp_full_match(t, '0x[0-9a-fA-F]{64}'), false)))
    AND coalesce(regexp_full_match(data, '0x[0-9a-fA-F]*'), false)
    AND length(data) >= 2 + 64 * n_data"""


def _prefixed(text: str, p: str) -> str:
    if not p:
        return text
    for name in ("cfg", "sig", "spec", "cand", "valid", "unretracted", "live", "blk", "flat"):
        text = text.replace(f"{name} AS (", f"{p}{name} AS (").replace(f"FROM {name}", f"FROM {p}{name}")
        text = text.replace(f"JOIN {name} ", f"JOIN {p}{name} ").replace(f"{name}.", f"{p}{name}.")
    return text


def live_mainnet_ctes(stream_id: str = "token_events", prefix: str = "") -> str:
    """CTEs ending in ``live``: valid, unretracted watched logs, one per position, last landed."""
    return _prefixed(_live_mainnet(stream_id), prefix)


def live_l2_ctes(stream_id: str = "token_events_l2", prefix: str = "") -> str:
    """CTEs ending in ``live``: valid watched logs of the unretracted block row received last."""
    return _prefixed(_live_l2(stream_id), prefix)


def _live_mainnet(stream_id: str) -> str:
    return f"""cfg AS (
  SELECT lower(contract) AS c, from_block AS fb, network AS net FROM watched_contracts WHERE stream_id = '{stream_id}'),
sig AS (
  SELECT signaled_at, rollback_timestamp FROM fork_signals
  WHERE network = (SELECT net FROM cfg) AND coalesce(rollback_timestamp, 0) <> 0),
{SPEC_CTE},
cand AS (
  SELECT l.*, s.event_name, s.n_idx, s.n_data
  FROM chain_logs l JOIN spec s ON l.topic0 = s.topic0
  WHERE lower(l.address) = (SELECT c FROM cfg) AND l.block_number >= (SELECT fb FROM cfg)),
valid AS (SELECT * FROM cand WHERE {VALID_CONDITION}),
unretracted AS (
  SELECT * FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM sig WHERE sig.signaled_at > v.landed_at AND v.block_timestamp > sig.rollback_timestamp)),
live AS (
  SELECT * FROM unretracted
  QUALIFY row_number() OVER (PARTITION BY block_number, log_index ORDER BY landed_at DESC) = 1)"""


def _live_l2(stream_id: str) -> str:
    return f"""cfg AS (
  SELECT lower(contract) AS c, from_block AS fb, network AS net FROM watched_contracts WHERE stream_id = '{stream_id}'),
sig AS (
  SELECT signaled_at, rollback_timestamp FROM fork_signals
  WHERE network = (SELECT net FROM cfg) AND coalesce(rollback_timestamp, 0) <> 0),
{SPEC_CTE},
blk AS (
  SELECT * FROM chain_blocks b
  WHERE NOT EXISTS (SELECT 1 FROM sig WHERE sig.signaled_at > b.received_at AND b.header.timestamp > sig.rollback_timestamp)
  QUALIFY row_number() OVER (PARTITION BY header.number
    ORDER BY received_at DESC, coalesce(len(logs), 0) DESC, coalesce(len(transactions), 0) DESC) = 1),
flat AS (
  SELECT header.number AS block_number, header.hash AS block_hash, header.timestamp AS block_timestamp,
         u.log.address AS address, u.log.topics AS topics, u.log.topics[1] AS topic0, u.log.data AS data,
         u.log.transactionHash AS transaction_hash, u.log.logIndex AS log_index, received_at AS landed_at
  FROM blk, unnest(blk.logs) AS u(log)),
cand AS (
  SELECT f.*, s.event_name, s.n_idx, s.n_data
  FROM flat f JOIN spec s ON f.topic0 = s.topic0
  WHERE lower(f.address) = (SELECT c FROM cfg) AND f.block_number >= (SELECT fb FROM cfg)),
live AS (SELECT * FROM cand WHERE {VALID_CONDITION})"""


def transfer_rows(source: str = "live") -> str:
    return f"""SELECT block_number, log_index, transaction_hash, lower(address) AS contract,
         {ts('block_timestamp')} AS timestamp,
         {addr('topics[2]')} AS "from", {addr('topics[3]')} AS "to", {uint256(word(0))} AS v
  FROM {source} WHERE event_name = 'Transfer'"""


def balances_sql(live_ctes: str) -> str:
    return f"""WITH {live_ctes},
tr AS ({transfer_rows()}),
legs AS (
  SELECT contract, "to" AS account, v AS amt FROM tr
  UNION ALL SELECT contract, "from" AS account, 0::BIGNUM - v AS amt FROM tr)
SELECT contract, account, sum(amt)::VARCHAR AS balance FROM legs WHERE account <> {ZERO} GROUP BY contract, account"""
