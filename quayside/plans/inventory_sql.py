"""DuckDB SQL equivalents of the inventory queries."""

from quayside.plans.shared_sql import trimmed

_INVENTORY = f"""
WITH RECURSIVE rules AS (
    SELECT resource_id AS group_id, unnest(ip_permissions) AS rule
    FROM cloud_resources WHERE resource_kind = 'security_group'
), open_groups AS (
    SELECT DISTINCT group_id FROM rules WHERE list_contains(rule.ip_ranges, '0.0.0.0/0')
), attachments AS (
    SELECT resource_id, resource_kind, resource_state, unnest(group_ids) AS group_id
    FROM cloud_resources
), tags AS (
    SELECT resource_id, place, lower({trimmed("tag.tag_key")}) AS key,
           {trimmed("tag.tag_value")} AS value
    FROM (
        SELECT resource_id, unnest(resource_tags) AS tag,
               generate_subscripts(resource_tags, 1) AS place
        FROM cloud_resources
    ) WHERE tag.tag_key IS NOT NULL
), tag_facts AS (
    SELECT resource_id, list_sort(list(DISTINCT key)) AS keys,
           bool_or(contains(key, 'expiry-date') AND value <= '2024-01-10') AS expired,
           first(lower(value) ORDER BY place) FILTER (key = 'owner') AS owner_tag
    FROM tags GROUP BY resource_id
), resources AS (
    SELECT *, coalesce(keys, []) AS tag_keys, coalesce(expired, false) AS is_expired,
           [k FOR k IN ['expiry-date', 'name', 'owner']
              IF NOT list_contains(coalesce(keys, []), k)] AS missing_keys,
           resource_id IN (SELECT resource_id FROM attachments JOIN open_groups USING (group_id))
               AS is_open
    FROM cloud_resources LEFT JOIN tag_facts USING (resource_id)
), active AS (
    SELECT *, CASE
        WHEN is_open THEN ['OPEN_INGRESS']
        WHEN resource_kind = 'machine' AND resource_tags IS NULL THEN ['NO_TAGS']
        ELSE if(is_expired, ['EXPIRED'], []) || if(len(missing_keys) > 0, ['MISSING_TAGS'], [])
    END AS reasons
    FROM resources
    WHERE resource_kind = 'machine' AND resource_state = 'running'
       OR resource_kind = 'db_cluster' AND resource_state = 'available'
       OR resource_kind = 'db_instance' AND resource_state = 'available'
          AND db_engine IS DISTINCT FROM 'aurora'
)"""

COMPLIANCE_AUDIT = f"""{_INVENTORY}
SELECT resource_id, unnest(reasons) AS reason, resource_kind, region_name FROM active
"""

MACHINE_AUDIT = f"""
SELECT resource_id, reason, region_name FROM ({COMPLIANCE_AUDIT}) WHERE resource_kind = 'machine'
"""

DATABASE_AUDIT = f"SELECT * FROM ({COMPLIANCE_AUDIT}) WHERE resource_kind <> 'machine'"

VIOLATIONS_BY_OWNER = f"""{_INVENTORY}
SELECT coalesce(nullif(owner_tag, ''), '(none)') AS owner_name,
       count(*) AS audited_count,
       count(*) FILTER (len(reasons) > 0) AS violating_count,
       count(*) FILTER (list_contains(reasons, 'OPEN_INGRESS')) AS open_ingress_count,
       count(*) FILTER (list_contains(reasons, 'NO_TAGS')) AS no_tags_count,
       count(*) FILTER (list_contains(reasons, 'EXPIRED')) AS expired_count,
       count(*) FILTER (list_contains(reasons, 'MISSING_TAGS')) AS missing_tags_count
FROM active GROUP BY 1
"""

ACTIVE_RESOURCES = f"""{_INVENTORY}
SELECT resource_id, resource_kind, region_name, db_engine FROM active
"""

MISSING_TAGS = f"""{_INVENTORY}
SELECT resource_id, tag_keys, missing_keys FROM active WHERE len(missing_keys) > 0
"""

TAG_KEYS = f"{_INVENTORY} SELECT resource_id, tag_keys FROM resources"

IS_EXPIRED = f"{_INVENTORY} SELECT resource_id, is_expired FROM resources"

OPEN_INGRESS = f"""{_INVENTORY}
SELECT resource_id, resource_kind, resource_state, list_sort(list(DISTINCT group_id)) AS open_groups
FROM attachments JOIN open_groups USING (group_id) GROUP BY ALL
"""

INDIRECT_EXPOSURE = f"""{_INVENTORY}, admissions AS (
    SELECT DISTINCT group_id, unnest(rule.source_groups) AS admitted FROM rules
), chains AS (
    SELECT group_id, [group_id] AS chain FROM open_groups
    UNION ALL
    SELECT a.group_id, list_append(chain, a.group_id)
    FROM chains c JOIN admissions a ON a.admitted = c.group_id
    WHERE NOT list_contains(chain, a.group_id)
)
SELECT resource_id, (len(chain) - 1)::INTEGER AS hops, chain[1] AS entry_group
FROM attachments JOIN chains USING (group_id)
QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY len(chain), chain[1]) = 1
"""

FIRST_ACTIVE = """
SELECT region_name, resource_name, resource_id, resource_state, created_at
FROM cloud_resources
WHERE resource_kind = 'compute_cluster' AND resource_name IS NOT NULL
  AND resource_state IN ('STARTING', 'BOOTSTRAPPING', 'RUNNING', 'WAITING')
  AND created_at BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '3000-01-01'
QUALIFY row_number() OVER (
    PARTITION BY region_name, resource_name ORDER BY created_at DESC, resource_id
) = 1
"""
