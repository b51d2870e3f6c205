"""Shared fragments of the reference SQL (DuckDB dialect) kept beside the jobs.

The reference SQL states each job's answer as brute force over the same
tables, as an independent check of the Spark plans.
"""

# Clean events: valid rows, one per seq, a null property map read as empty.
CLEAN_EVENTS = """
  SELECT DISTINCT ON (seq) seq, device_id, ts_ms, event_type,
         coalesce(properties, MAP{}::MAP(VARCHAR, VARCHAR)) AS properties
  FROM event_history WHERE device_id <> '' AND event_type <> '' AND ts_ms > 0
"""


def props_ok(event_props: str, required: str) -> str:
    """Every required key present in the event with an equal value."""
    return (f"coalesce(list_bool_and(list_transform(map_keys({required}), "
            f"lambda k: coalesce({event_props}[k] = {required}[k], false))), true)")


def in_range(ts: str, atom: str) -> str:
    """Inclusive range of an atom, sentinels read as open bounds."""
    return (f"({atom}.start_ms IS NULL OR {atom}.start_ms IN (-1, 0) OR {ts} >= {atom}.start_ms) AND "
            f"({atom}.end_ms IS NULL OR {atom}.end_ms IN (-1, 9223372036854775807) OR {ts} <= {atom}.end_ms)")


def parsed_record(value: str) -> str:
    """Typed fields and the reject reason of one JSON event record (DuckDB JSON functions)."""
    raw = value
    checked = f"(CASE WHEN json_valid({raw}) THEN {raw} END)"
    value = f"(CASE WHEN json_type({checked}) = 'OBJECT' THEN {checked} END)"
    ts_text = f"({value} ->> '$.timeStamp')"
    ok_json = f"({value} IS NOT NULL)"
    device = f"({value} ->> '$.deviceId')"
    etype = f"({value} ->> '$.eventId')"
    ts_ok = f"coalesce(regexp_full_match({ts_text}, '[0-9]{{1,18}}'), false)"
    return f"""
      CASE WHEN NOT coalesce({ok_json}, false) THEN 'bad_json'
           WHEN {device} IS NULL OR {device} = '' THEN 'missing_device'
           WHEN {etype} IS NULL OR {etype} = '' THEN 'missing_type'
           WHEN NOT {ts_ok} THEN 'missing_time' END AS reason,
      {device} AS device_id, {etype} AS event_type,
      CASE WHEN {ts_ok} THEN CAST({ts_text} AS BIGINT) END AS ts_ms,
      {value} ->> '$.account' AS account, {value} ->> '$.appId' AS app_id,
      {value} ->> '$.appVersion' AS app_version, {value} ->> '$.carrier' AS carrier,
      {value} ->> '$.deviceType' AS device_type, {value} ->> '$.ip' AS ip,
      TRY_CAST({value} ->> '$.latitude' AS DOUBLE) AS latitude,
      TRY_CAST({value} ->> '$.longitude' AS DOUBLE) AS longitude,
      {value} ->> '$.netType' AS net_type, {value} ->> '$.osName' AS os_name,
      {value} ->> '$.osVersion' AS os_version, {value} ->> '$.releaseChannel' AS release_channel,
      {value} ->> '$.resolution' AS resolution, {value} ->> '$.sessionId' AS session_id,
      json_transform({value} -> '$.properties', '"MAP(VARCHAR, VARCHAR)"') AS properties
"""


# Records of the single-event topic, one per msg_id, with parsed fields and reason.
TOPIC_RECORDS = f"""
  SELECT msg_id, received_at, value, {parsed_record('value')}
  FROM (SELECT DISTINCT ON (msg_id) * FROM event_messages WHERE topic = 'action_log')
"""

# Valid events of the single-event topic (seq = msg_id), without properties.
TOPIC_EVENTS = f"""
  SELECT msg_id AS seq, * EXCLUDE (msg_id, reason, value) FROM ({TOPIC_RECORDS}) WHERE reason IS NULL
"""


def atom_text(event_type: str, props: str) -> str:
    """``type{k=v,...}`` with keys in binary order."""
    return (f"coalesce({event_type}, '') || '{{' || coalesce(array_to_string(list_transform("
            f"list_sort(map_keys({props})), lambda k: k || '=' || coalesce({props}[k], '')), ','), '') || '}}'")


# Every rule condition as one row (trigger, count atoms, steps) with raw bounds.
RULE_ATOMS = """
  SELECT rule_id, 'trigger' AS kind, 0 AS idx, "trigger".event_type AS event_type,
         "trigger".properties AS properties, NULL::INT AS threshold, "trigger".start_ms AS s,
         "trigger".end_ms AS e, NULL::BIGINT AS trailing_ms FROM rules
  UNION ALL
  SELECT rule_id, 'count', i - 1, a.event_type, a.properties, a.threshold, a.start_ms, a.end_ms, a.trailing_ms
  FROM (SELECT rule_id, unnest(counts) AS a, generate_subscripts(counts, 1) AS i FROM rules)
  UNION ALL
  SELECT rule_id, 'step', i - 1, a.event_type, a.properties, NULL, a.start_ms, a.end_ms, a.trailing_ms
  FROM (SELECT rule_id, unnest(sequence) AS a, generate_subscripts(sequence, 1) AS i FROM rules
        WHERE sequence IS NOT NULL)
"""
