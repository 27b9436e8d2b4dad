good_readings AS (
  SELECT upper(trim(machine_id)) AS machine_id, ts,
    CASE WHEN isfinite(spindle_temp) OR isinf(spindle_temp) THEN spindle_temp END AS spindle_temp,
    CASE WHEN isfinite(ambient_temp) OR isinf(ambient_temp) THEN ambient_temp END AS ambient_temp,
    CASE WHEN isfinite(vibration_rms) OR isinf(vibration_rms) THEN vibration_rms END AS vibration_rms,
    CASE WHEN isfinite(coolant_flow) OR isinf(coolant_flow) THEN coolant_flow END AS coolant_flow,
    CASE WHEN isfinite(feed_rate) OR isinf(feed_rate) THEN feed_rate END AS feed_rate,
    CASE WHEN isfinite(spindle_speed) OR isinf(spindle_speed) THEN spindle_speed END AS spindle_speed,
    CASE WHEN isfinite(load_pct) OR isinf(load_pct) THEN load_pct END AS load_pct,
    CASE WHEN isfinite(power_kw) OR isinf(power_kw) THEN power_kw END AS power_kw,
    CASE WHEN isfinite(tool_wear) OR isinf(tool_wear) THEN tool_wear END AS tool_wear,
    received_at, reading_id
  FROM telemetry
  WHERE upper(trim(machine_id)) <> '' AND ts >= TIMESTAMP '2000-01-01 00:00:00' AND ts <= received_at
),
clean AS (
  SELECT machine_id, ts, spindle_temp, ambient_temp, vibration_rms, coolant_flow, feed_rate,
    spindle_speed, load_pct, power_kw, tool_wear, received_at, reading_id
  FROM (SELECT *, row_number() OVER (PARTITION BY machine_id, ts
                                     ORDER BY received_at DESC, reading_id DESC) AS rn
        FROM good_readings)
  WHERE rn = 1
),
good_labels AS (
  SELECT upper(trim(machine_id)) AS machine_id, ts,
    CASE WHEN lower(trim(overheat)) IN ('1', '1.0', 'true', 'yes') THEN 1
         WHEN lower(trim(overheat)) IN ('0', '0.0', 'false', 'no') THEN 0 END AS overheat,
    labelled_at
  FROM overheat_labels
),
labels AS (
  SELECT machine_id, ts, overheat, labelled_at
  FROM (SELECT *, row_number() OVER (PARTITION BY machine_id, ts
                                     ORDER BY labelled_at DESC, overheat DESC) AS rn
        FROM good_labels WHERE overheat IS NOT NULL AND machine_id <> '')
  WHERE rn = 1
),
labelled AS (
  SELECT c.*, l.overheat FROM clean c JOIN labels l USING (machine_id, ts)
),
states AS (
  SELECT *,
    CASE WHEN vibration_rms IS NULL THEN NULL WHEN vibration_rms < 1.5 THEN 'normal' ELSE 'high' END AS vibration_state,
    CASE WHEN coolant_flow IS NULL THEN NULL WHEN coolant_flow < 9.0 THEN 'low' ELSE 'normal' END AS coolant_state,
    CASE WHEN spindle_temp IS NULL THEN NULL WHEN spindle_temp < 80 THEN 'normal' ELSE 'high' END AS temp_state
  FROM clean
),
labelled_states AS (
  SELECT s.*, l.overheat FROM states s JOIN labels l USING (machine_id, ts)
),
wo_text AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY work_order_id) AS rn FROM maintenance_log)
  WHERE rn = 1
),
wo_parts AS (
  SELECT *,
    regexp_full_match(performed_at,
      '(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?') AS iso_ok,
    regexp_extract(performed_at,
      '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?$',
      ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS p
  FROM wo_text
),
wo_parsed AS (
  SELECT work_order_id, performed_at AS raw_performed_at, machine_id AS raw_machine_id,
    duration AS raw_duration, success AS raw_success, technician, notes,
    CASE WHEN iso_ok THEN
      try_cast(p.y || '-' || p.mo || '-' || p.d || ' '
               || CASE WHEN p.h = '' THEN '00:00:00' ELSE p.h || ':' || p.mi || ':' || p.s END
               || CASE WHEN p.f = '' THEN '' ELSE '.' || p.f END AS TIMESTAMP)
      - to_minutes(CASE WHEN p.z IN ('', 'Z') THEN 0
                        ELSE (CASE WHEN p.z[1] = '-' THEN -1 ELSE 1 END)
                             * (CAST(p.z[2:3] AS INTEGER) * 60 + CAST(p.z[5:6] AS INTEGER)) END)
    END AS performed_at,
    upper(trim(machine_id)) AS machine_id,
    array_to_string(list_transform(
      string_split(lower(trim(regexp_replace(action, '[\s\x{00A0}]+', ' ', 'g'))), ' '),
      lambda w: upper(w[1]) || w[2:]), ' ') AS action,
    CASE WHEN regexp_full_match(duration, '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(duration AS DOUBLE) END AS duration,
    CASE WHEN lower(trim(success)) IN ('true', 'yes', '1') THEN true
         WHEN lower(trim(success)) IN ('false', 'no', '0') THEN false END AS success
  FROM wo_parts
),
wo_checked AS (
  SELECT *,
    (machine_id IS NULL OR machine_id = '' OR performed_at IS NULL
     OR (coalesce(raw_duration, '') <> '' AND duration IS NULL)
     OR (coalesce(trim(raw_success), '') <> '' AND success IS NULL)) AS unreadable
  FROM wo_parsed
),
work_orders AS (
  SELECT work_order_id, performed_at, machine_id, action, duration, success, technician, notes
  FROM wo_checked WHERE NOT unreadable
),
-- knowledge graph and network
class_t AS (
  SELECT 'http://example.org/factory#' || c AS subject, 'rdf:type' AS predicate, 'owl:Class' AS object, false AS is_literal, CAST(NULL AS VARCHAR) AS datatype
  FROM (SELECT unnest(['Component', 'FailureCause', 'Symptom', 'Procedure']) AS c)
),
component_t AS (
  SELECT DISTINCT * FROM (
    SELECT (CASE WHEN name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(name, ' ', '_')), '%2F', '/') END) AS subject, 'rdf:type' AS predicate, 'http://example.org/factory#Component' AS object, false AS is_literal, CAST(NULL AS VARCHAR) AS datatype FROM components
    UNION ALL SELECT (CASE WHEN name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(name, ' ', '_')), '%2F', '/') END), 'rdfs:label', name, true, NULL FROM components WHERE name IS NOT NULL
    UNION ALL SELECT (CASE WHEN name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(name, ' ', '_')), '%2F', '/') END), 'http://example.org/factory#partOf', (CASE WHEN parent_component IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(parent_component, ' ', '_')), '%2F', '/') END), false, NULL FROM components WHERE parent_component IS NOT NULL)
),
cause_t AS (
  SELECT DISTINCT * FROM (
    SELECT (CASE WHEN name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(name, ' ', '_')), '%2F', '/') END) AS subject, 'rdf:type' AS predicate, 'http://example.org/factory#FailureCause' AS object, false AS is_literal, CAST(NULL AS VARCHAR) AS datatype FROM causes
    UNION ALL SELECT (CASE WHEN name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(name, ' ', '_')), '%2F', '/') END), 'rdfs:label', name, true, NULL FROM causes WHERE name IS NOT NULL)
),
symptom_t AS (
  SELECT DISTINCT * FROM (
    SELECT (CASE WHEN name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(name, ' ', '_')), '%2F', '/') END) AS subject, 'rdf:type' AS predicate, 'http://example.org/factory#Symptom' AS object, false AS is_literal, CAST(NULL AS VARCHAR) AS datatype FROM symptoms
    UNION ALL SELECT (CASE WHEN name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(name, ' ', '_')), '%2F', '/') END), 'rdfs:label', name, true, NULL FROM symptoms WHERE name IS NOT NULL)
),
relation_t AS (
  SELECT DISTINCT (CASE WHEN subj IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(subj, ' ', '_')), '%2F', '/') END) AS subject, 'http://example.org/factory#' || pred AS predicate, (CASE WHEN obj IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(obj, ' ', '_')), '%2F', '/') END) AS object, false AS is_literal, CAST(NULL AS VARCHAR) AS datatype
  FROM relations WHERE pred IS NOT NULL AND obj IS NOT NULL
),
literal_t AS (
  SELECT procedure_id, 'cost' AS attribute, spare_parts_cost_eur AS value, CAST(spare_parts_cost_eur AS VARCHAR) AS lexical, 'xsd:float' AS datatype
  FROM procedures WHERE spare_parts_cost_eur IS NOT NULL
  UNION ALL SELECT procedure_id, 'effort', effort_h, CAST(effort_h AS VARCHAR), 'xsd:float' FROM procedures WHERE effort_h IS NOT NULL
  UNION ALL SELECT procedure_id, 'risk', risk_rating,
    CASE WHEN risk_rating = floor(risk_rating) THEN CAST(CAST(risk_rating AS BIGINT) AS VARCHAR) ELSE CAST(risk_rating AS VARCHAR) END,
    CASE WHEN risk_rating = floor(risk_rating) THEN 'xsd:integer' ELSE 'xsd:float' END
  FROM procedures WHERE risk_rating IS NOT NULL
),
procedure_t AS (
  SELECT DISTINCT * FROM (
    SELECT (CASE WHEN name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(name, ' ', '_')), '%2F', '/') END) AS subject, 'rdf:type' AS predicate, 'http://example.org/factory#Procedure' AS object, false AS is_literal, CAST(NULL AS VARCHAR) AS datatype FROM procedures
    UNION ALL SELECT (CASE WHEN p.name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(p.name, ' ', '_')), '%2F', '/') END), 'http://example.org/factory#' || l.attribute, l.lexical, true, l.datatype
      FROM procedures p JOIN literal_t l USING (procedure_id)
    UNION ALL SELECT (CASE WHEN name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(name, ' ', '_')), '%2F', '/') END), 'http://example.org/factory#mitigates', (CASE WHEN mitigates_cause IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(mitigates_cause, ' ', '_')), '%2F', '/') END), false, NULL FROM procedures WHERE mitigates_cause IS NOT NULL)
),
graph AS (
  SELECT * FROM class_t UNION SELECT * FROM component_t UNION SELECT * FROM cause_t UNION SELECT * FROM symptom_t
  UNION SELECT * FROM relation_t UNION SELECT * FROM procedure_t
),
pfc AS (
  SELECT DISTINCT c.name AS cause, m.subject AS procedure, cost.v AS cost, effort.v AS effort, risk.v AS risk
  FROM (SELECT DISTINCT name FROM causes WHERE name IS NOT NULL) c
  JOIN graph m ON m.predicate = 'http://example.org/factory#mitigates' AND m.object = (CASE WHEN c.name IS NULL THEN 'Unknown' ELSE 'http://example.org/factory#' || replace(url_encode(replace(c.name, ' ', '_')), '%2F', '/') END)
  LEFT JOIN (SELECT subject, CAST(object AS DOUBLE) AS v FROM graph WHERE predicate = 'http://example.org/factory#cost' AND is_literal) cost ON cost.subject = m.subject
  LEFT JOIN (SELECT subject, CAST(object AS DOUBLE) AS v FROM graph WHERE predicate = 'http://example.org/factory#effort' AND is_literal) effort ON effort.subject = m.subject
  LEFT JOIN (SELECT subject, CAST(object AS DOUBLE) AS v FROM graph WHERE predicate = 'http://example.org/factory#risk' AND is_literal) risk ON risk.subject = m.subject
),
ranked AS (
  SELECT cause, CAST(row_number() OVER (PARTITION BY cause ORDER BY cost ASC NULLS LAST, effort ASC NULLS LAST,
                                         risk ASC NULLS LAST, procedure) AS INTEGER) AS rank,
    procedure, cost, effort, risk
  FROM pfc
),
effects AS (
  SELECT r.subject AS cause, r.predicate, r.object AS effect,
    (SELECT min(substr(t.object, 28)) FROM graph t WHERE t.subject = r.object AND t.predicate = 'rdf:type'
       AND t.object IN ('http://example.org/factory#Component', 'http://example.org/factory#FailureCause', 'http://example.org/factory#Symptom', 'http://example.org/factory#Procedure')) AS effect_class
  FROM relation_t r
  WHERE EXISTS (SELECT 1 FROM graph t WHERE t.subject = r.subject AND t.predicate = 'rdf:type' AND t.object = 'http://example.org/factory#FailureCause')
),
labelled_post AS (
  SELECT machine_id, ts, overheat, CASE WHEN (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) > 0 THEN (j100 + j101 + j110 + j111) / (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) END AS p_bearing, CASE WHEN (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) > 0 THEN (j010 + j011 + j110 + j111) / (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) END AS p_filter, CASE WHEN (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) > 0 THEN (j001 + j011 + j101 + j111) / (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) END AS p_overheat
  FROM (SELECT *, 0.6664::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.1::DOUBLE ELSE 0.9::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN overheat IS NULL OR overheat = 0 THEN 1.0 ELSE 0.0 END) AS j000, 0.013600000000000001::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.1::DOUBLE ELSE 0.9::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.95::DOUBLE ELSE 0.050000000000000044::DOUBLE END) * (CASE WHEN overheat IS NULL OR overheat = 1 THEN 1.0 ELSE 0.0 END) AS j001, 0.036000000000000004::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.1::DOUBLE ELSE 0.9::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.9::DOUBLE ELSE 0.09999999999999998::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN overheat IS NULL OR overheat = 0 THEN 1.0 ELSE 0.0 END) AS j010, 0.08399999999999999::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.1::DOUBLE ELSE 0.9::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.9::DOUBLE ELSE 0.09999999999999998::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.95::DOUBLE ELSE 0.050000000000000044::DOUBLE END) * (CASE WHEN overheat IS NULL OR overheat = 1 THEN 1.0 ELSE 0.0 END) AS j011, 0.068::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.85::DOUBLE ELSE 0.15000000000000002::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN overheat IS NULL OR overheat = 0 THEN 1.0 ELSE 0.0 END) AS j100, 0.10200000000000001::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.85::DOUBLE ELSE 0.15000000000000002::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.95::DOUBLE ELSE 0.050000000000000044::DOUBLE END) * (CASE WHEN overheat IS NULL OR overheat = 1 THEN 1.0 ELSE 0.0 END) AS j101, 0.0015000000000000013::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.85::DOUBLE ELSE 0.15000000000000002::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.9::DOUBLE ELSE 0.09999999999999998::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN overheat IS NULL OR overheat = 0 THEN 1.0 ELSE 0.0 END) AS j110, 0.028499999999999998::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.85::DOUBLE ELSE 0.15000000000000002::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.9::DOUBLE ELSE 0.09999999999999998::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.95::DOUBLE ELSE 0.050000000000000044::DOUBLE END) * (CASE WHEN overheat IS NULL OR overheat = 1 THEN 1.0 ELSE 0.0 END) AS j111 FROM labelled_states)
),
sensor_post AS (
  SELECT machine_id, ts, vibration_state, coolant_state, temp_state, CASE WHEN (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) > 0 THEN (j100 + j101 + j110 + j111) / (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) END AS p_bearing, CASE WHEN (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) > 0 THEN (j010 + j011 + j110 + j111) / (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) END AS p_filter, CASE WHEN (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) > 0 THEN (j001 + j011 + j101 + j111) / (j000 + j001 + j010 + j011 + j100 + j101 + j110 + j111) END AS p_overheat
  FROM (SELECT *, 0.6664::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.1::DOUBLE ELSE 0.9::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * 1.0 AS j000, 0.013600000000000001::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.1::DOUBLE ELSE 0.9::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.95::DOUBLE ELSE 0.050000000000000044::DOUBLE END) * 1.0 AS j001, 0.036000000000000004::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.1::DOUBLE ELSE 0.9::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.9::DOUBLE ELSE 0.09999999999999998::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * 1.0 AS j010, 0.08399999999999999::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.1::DOUBLE ELSE 0.9::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.9::DOUBLE ELSE 0.09999999999999998::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.95::DOUBLE ELSE 0.050000000000000044::DOUBLE END) * 1.0 AS j011, 0.068::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.85::DOUBLE ELSE 0.15000000000000002::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * 1.0 AS j100, 0.10200000000000001::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.85::DOUBLE ELSE 0.15000000000000002::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.95::DOUBLE ELSE 0.050000000000000044::DOUBLE END) * 1.0 AS j101, 0.0015000000000000013::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.85::DOUBLE ELSE 0.15000000000000002::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.9::DOUBLE ELSE 0.09999999999999998::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.05::DOUBLE ELSE 0.95::DOUBLE END) * 1.0 AS j110, 0.028499999999999998::DOUBLE * (CASE WHEN vibration_state IS NULL THEN 1.0 WHEN vibration_state = 'high' THEN 0.85::DOUBLE ELSE 0.15000000000000002::DOUBLE END) * (CASE WHEN coolant_state IS NULL THEN 1.0 WHEN coolant_state = 'low' THEN 0.9::DOUBLE ELSE 0.09999999999999998::DOUBLE END) * (CASE WHEN temp_state IS NULL THEN 1.0 WHEN temp_state = 'high' THEN 0.95::DOUBLE ELSE 0.050000000000000044::DOUBLE END) * 1.0 AS j111 FROM states)
),
