"""Reference SQL for the survey jobs, written for DuckDB over the landed tables.

The wide table is unpivoted to ``(row, activity, minutes)`` and each activity column
is assigned its family by the longest matching name prefix; family hours are the
sums of complete families only.  This is deliberately a different formulation from
the Spark jobs, which sum the columns of a row directly.
"""

_FAMILY_OF_COLUMN = """
    CASE WHEN starts_with(column_name, 't1801') OR starts_with(column_name, 't1803') THEN 'primaryNeeds'
         WHEN starts_with(column_name, 't1805') THEN 'work'
         WHEN substr(column_name, 1, 3) IN ('t01', 't03', 't11') THEN 'primaryNeeds'
         WHEN substr(column_name, 1, 3) = 't05' THEN 'work'
         WHEN substr(column_name, 1, 3) IN ('t02', 't04', 't06', 't07', 't08', 't09', 't10',
                                            't12', 't13', 't14', 't15', 't16', 't18') THEN 'other'
    END
"""

# Respondent rows with their family hours, labels and the kept summary.
_SUMMARY = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM respondents),
cols AS (
  SELECT column_name AS activity, ordinal_position,
    """ + _FAMILY_OF_COLUMN + """ AS family
  FROM information_schema.columns
  WHERE table_name = 'respondents' AND regexp_full_match(column_name, 't[0-9]{6}')),
expected AS (SELECT family, count(*) AS n FROM cols WHERE family IS NOT NULL GROUP BY family),
long AS (SELECT * FROM (UNPIVOT r ON COLUMNS('^t[0-9]{6}$') INTO NAME activity VALUE minutes)),
fam AS (SELECT l.rid, c.family, count(l.minutes) AS n, sum(l.minutes) AS total
        FROM long l JOIN cols c USING (activity) WHERE c.family IS NOT NULL GROUP BY l.rid, c.family),
hours AS (SELECT f.rid, f.family, CASE WHEN f.n = e.n THEN f.total / 60 END AS h
          FROM fam f JOIN expected e USING (family)),
hw AS (SELECT rid,
              sum(h) FILTER (WHERE family = 'primaryNeeds') AS primaryNeeds,
              sum(h) FILTER (WHERE family = 'work') AS work,
              sum(h) FILTER (WHERE family = 'other') AS other
       FROM hours GROUP BY rid),
per_row AS (
  SELECT r.rid, r.respondent_id, r.telfs, r.tesex, r.teage, r.tudiaryday, r.tufinlwgt, hw.primaryNeeds, hw.work, hw.other,
         CASE WHEN r.telfs >= 1 AND r.telfs < 3 THEN 'working' ELSE 'not working' END AS working,
         CASE WHEN r.tesex = 1 THEN 'male' ELSE 'female' END AS sex,
         CASE WHEN r.teage >= 15 AND r.teage <= 22 THEN 'young'
              WHEN r.teage >= 23 AND r.teage <= 55 THEN 'active' ELSE 'elder' END AS age
  FROM r LEFT JOIN hw USING (rid)),
summary AS (SELECT * FROM per_row WHERE telfs <= 4)
"""

FAMILY_HOURS = _SUMMARY + "SELECT respondent_id, primaryNeeds, work, other FROM per_row"

LABEL_WORKING = _SUMMARY + "SELECT respondent_id, telfs, working FROM per_row"
LABEL_SEX = _SUMMARY + "SELECT respondent_id, tesex, sex FROM per_row"
LABEL_AGE = _SUMMARY + "SELECT respondent_id, teage, age FROM per_row"

ACTIVITY_SUMMARY = _SUMMARY + "SELECT working, sex, age, primaryNeeds, work, other FROM summary"

GROUPED_MEANS = _SUMMARY + """
SELECT working, sex, age, round(avg(primaryNeeds), 1) AS primaryNeeds, round(avg(work), 1) AS work,
       round(avg(other), 1) AS other
FROM summary GROUP BY working, sex, age ORDER BY working, sex, age
"""

PREVIEW_ROWS = _SUMMARY + """
SELECT working, sex, age, primaryNeeds, work, other FROM summary
ORDER BY working NULLS FIRST, sex NULLS FIRST, age NULLS FIRST,
         primaryNeeds NULLS FIRST, work NULLS FIRST, other NULLS FIRST
LIMIT 20
"""

GROUPED_MEANS_ROLLUP = _SUMMARY + """
SELECT working, sex, age, count(*)::BIGINT AS n_rows, round(avg(primaryNeeds), 1) AS primaryNeeds,
       round(avg(work), 1) AS work, round(avg(other), 1) AS other
FROM summary GROUP BY ROLLUP (working, sex, age)
"""

GROUP_SIZES = _SUMMARY + """
SELECT working, sex, age, count(*)::BIGINT AS n_rows, count(DISTINCT respondent_id)::BIGINT AS n_respondents
FROM summary GROUP BY working, sex, age
"""

FAMILY_HOURS_BY_DIARY_DAY = _SUMMARY + """
SELECT tudiaryday, working, count(*)::BIGINT AS n_rows, round(avg(primaryNeeds), 1) AS primaryNeeds,
       round(avg(work), 1) AS work, round(avg(other), 1) AS other
FROM summary GROUP BY tudiaryday, working
"""

MAJOR_CATEGORY_HOURS = _SUMMARY + """,
majors AS (SELECT substr(activity, 2, 2) AS major, count(*) AS n FROM cols GROUP BY 1),
per_major AS (
  SELECT l.rid, substr(l.activity, 2, 2) AS major, count(l.minutes) AS n, sum(l.minutes) AS total
  FROM long l GROUP BY 1, 2),
major_hours AS (
  SELECT p.rid, p.major, CASE WHEN p.n = m.n THEN p.total / 60 END AS h FROM per_major p JOIN majors m USING (major))
SELECT s.working, s.sex, s.age, m.major, avg(m.h) AS hours
FROM summary s JOIN major_hours m USING (rid) GROUP BY 1, 2, 3, 4
"""

ACTIVITY_PARTICIPATION = _SUMMARY + """,
labels AS (SELECT DISTINCT working FROM summary),
stats AS (
  SELECT l.activity, s.working, count(l.minutes)::BIGINT AS n_rows, count_if(l.minutes > 0)::BIGINT AS n_doing,
         avg(l.minutes) FILTER (WHERE l.minutes > 0) AS mean_minutes
  FROM summary s JOIN long l USING (rid) GROUP BY 1, 2)
SELECT c.activity, w.working, coalesce(st.n_rows, 0)::BIGINT AS n_rows, coalesce(st.n_doing, 0)::BIGINT AS n_doing,
       CASE WHEN coalesce(st.n_rows, 0) > 0 THEN st.n_doing / st.n_rows END AS share, st.mean_minutes
FROM cols c CROSS JOIN labels w LEFT JOIN stats st ON st.activity = c.activity AND st.working = w.working
"""

RESPONDENT_DUPLICATE_IDS = """
WITH versions AS (SELECT *, count(*) AS copies FROM respondents GROUP BY ALL)
SELECT respondent_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM versions GROUP BY respondent_id HAVING sum(copies) >= 2
"""

# Landed CSV lines: distinct lines, their file's header, role and first failing check.
_LINES = r"""
WITH lines AS (SELECT DISTINCT line_id, file_name, line_no, arrived_at, value FROM respondent_lines),
heads AS (SELECT file_name, any_value(value) AS header FROM lines WHERE line_no = 1 GROUP BY file_name),
c AS (
  SELECT l.*, h.header,
         list_transform(string_split(l.value, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS fields,
         list_transform(string_split(h.header, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS names,
         CASE WHEN l.line_no = 1 THEN 'header' WHEN trim(l.value) = '' THEN 'blank'
              WHEN l.value = h.header THEN 'header_copy' ELSE 'data' END AS kind
  FROM lines l LEFT JOIN heads h USING (file_name)),
v AS (
  SELECT *,
    CASE WHEN kind <> 'data' THEN NULL
         WHEN names IS NULL OR len(fields) <> len(names) THEN 'field_count'
         WHEN list_bool_or(list_transform(fields[2:], lambda m: m = '')) THEN 'empty_measure'
         WHEN list_bool_or(list_transform(fields[2:],
              lambda m: NOT regexp_full_match(m, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) THEN 'not_a_number'
    END AS reason
  FROM c)
"""

RESPONDENT_QUARANTINE = _LINES + "SELECT file_name, line_no, value, reason FROM v WHERE reason IS NOT NULL"

RESPONDENT_LOAD = _LINES + """
SELECT file_name, line_no, fields[1] AS respondent_id,
       list_transform(range(2, len(fields) + 1),
                      lambda i: struct_pack(name := names[i], value := CAST(fields[i] AS DOUBLE))) AS fields
FROM v WHERE kind = 'data' AND reason IS NULL
"""

SURVEY_FILE_AUDIT = _LINES + """
SELECT file_name, count(*)::BIGINT AS n_lines, count_if(kind = 'blank')::BIGINT AS n_blank,
       count_if(kind IN ('header', 'header_copy'))::BIGINT AS n_headers,
       count_if(kind = 'data' AND reason IS NULL)::BIGINT AS n_valid,
       count_if(kind = 'data' AND reason IS NOT NULL)::BIGINT AS n_invalid,
       min(arrived_at) AS first_arrived_at
FROM v GROUP BY file_name
"""

# The report computed from the landed lines: typed valid lines, then the summary.
ACTIVITY_REPORT_FROM_LINES = _LINES + r""",
typed AS (
  SELECT row_number() OVER () AS rid, names, fields FROM v WHERE kind = 'data' AND reason IS NULL),
idx AS (SELECT rid, names, fields, unnest(range(2, len(fields) + 1)) AS i FROM typed),
cells AS (SELECT rid, names[i] AS name, CAST(fields[i] AS DOUBLE) AS x FROM idx),
fam AS (
  SELECT rid, name, x,
    CASE WHEN starts_with(name, 't1801') OR starts_with(name, 't1803') THEN 'primaryNeeds'
         WHEN starts_with(name, 't1805') THEN 'work'
         WHEN substr(name, 1, 3) IN ('t01', 't03', 't11') THEN 'primaryNeeds'
         WHEN substr(name, 1, 3) = 't05' THEN 'work'
         WHEN substr(name, 1, 3) IN ('t02', 't04', 't06', 't07', 't08', 't09', 't10',
                                     't12', 't13', 't14', 't15', 't16', 't18') THEN 'other'
    END AS family
  FROM cells),
per_row AS (
  SELECT rid,
    max(x) FILTER (WHERE name = 'telfs') AS telfs, max(x) FILTER (WHERE name = 'tesex') AS tesex,
    max(x) FILTER (WHERE name = 'teage') AS teage,
    sum(x) FILTER (WHERE family = 'primaryNeeds') / 60 AS primaryNeeds,
    sum(x) FILTER (WHERE family = 'work') / 60 AS work,
    sum(x) FILTER (WHERE family = 'other') / 60 AS other
  FROM fam GROUP BY rid),
summary AS (
  SELECT CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
         CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
         CASE WHEN teage >= 15 AND teage <= 22 THEN 'young'
              WHEN teage >= 23 AND teage <= 55 THEN 'active' ELSE 'elder' END AS age,
         primaryNeeds, work, other
  FROM per_row WHERE telfs <= 4)
SELECT working, sex, age, round(avg(primaryNeeds), 1) AS primaryNeeds, round(avg(work), 1) AS work,
       round(avg(other), 1) AS other
FROM summary GROUP BY working, sex, age ORDER BY working, sex, age
"""

# Kept rows as (respondent_id, fields) with every other column in table order.
LABOR_FORCE_FILTER = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM respondents WHERE telfs <= 4),
cols AS (SELECT column_name AS name, ordinal_position FROM information_schema.columns
         WHERE table_name = 'respondents' AND column_name <> 'respondent_id'),
long AS (SELECT * FROM (UNPIVOT r ON COLUMNS(* EXCLUDE (rid, respondent_id)) INTO NAME name VALUE value)),
grid AS (SELECT r.rid, r.respondent_id, c.name, c.ordinal_position FROM r CROSS JOIN cols c)
SELECT any_value(g.respondent_id) AS respondent_id,
       list(struct_pack(name := g.name, value := CAST(l.value AS DOUBLE)) ORDER BY g.ordinal_position) AS fields
FROM grid g LEFT JOIN long l ON l.rid = g.rid AND l.name = g.name
GROUP BY g.rid
"""

# One family's minute columns per row as (respondent_id, fields), in table order.
COLUMN_FAMILIES_OTHER = _SUMMARY + """,
fcols AS (SELECT activity AS name, ordinal_position FROM cols WHERE family = 'other'),
grid AS (SELECT r.rid, r.respondent_id, c.name, c.ordinal_position FROM r CROSS JOIN fcols c)
SELECT any_value(g.respondent_id) AS respondent_id,
       list(struct_pack(name := g.name, value := CAST(l.minutes AS DOUBLE)) ORDER BY g.ordinal_position) AS fields
FROM grid g LEFT JOIN long l ON l.rid = g.rid AND l.activity = g.name
GROUP BY g.rid
"""

WEIGHTED_MEANS = _SUMMARY + """
SELECT working, sex, age, count(*)::BIGINT AS n_rows, sum(tufinlwgt) AS weight,
       round(sum(primaryNeeds * tufinlwgt) / sum(CASE WHEN primaryNeeds IS NOT NULL THEN tufinlwgt END), 1) AS primaryNeeds,
       round(sum(work * tufinlwgt) / sum(CASE WHEN work IS NOT NULL THEN tufinlwgt END), 1) AS work,
       round(sum(other * tufinlwgt) / sum(CASE WHEN other IS NOT NULL THEN tufinlwgt END), 1) AS other
FROM summary GROUP BY working, sex, age ORDER BY working, sex, age
"""

RESPONDENT_LATEST = _LINES + """,
landed AS (SELECT file_name, min(arrived_at) AS landed_at FROM respondent_lines GROUP BY file_name),
ids AS (SELECT DISTINCT line_id, file_name, line_no FROM respondent_lines),
rows AS (SELECT v.fields[1] AS respondent_id, v.file_name, v.line_no, l.landed_at, i.line_id,
                list_transform(range(2, len(v.fields) + 1),
                               lambda i: struct_pack(name := v.names[i], value := CAST(v.fields[i] AS DOUBLE))) AS fields
         FROM v JOIN landed l USING (file_name) JOIN ids i ON i.file_name = v.file_name AND i.line_no = v.line_no
         WHERE v.kind = 'data' AND v.reason IS NULL AND v.fields[1] <> '')
SELECT respondent_id, file_name, line_no, count(*) OVER (PARTITION BY respondent_id)::BIGINT AS n_lines, fields
FROM rows
QUALIFY row_number() OVER (PARTITION BY respondent_id
                           ORDER BY landed_at DESC, file_name DESC, line_no DESC, line_id DESC) = 1
"""

# Means and standard errors of the rows in ``used``.
_ESTIMATES = """,
means AS (SELECT working, sex, age, family, count(DISTINCT respondent_id) AS r, sum(w) AS total, sum(w * hours) / sum(w) AS mean
          FROM used GROUP BY ALL),
apart AS (SELECT working, sex, age, family, respondent_id, sum(w * (hours - mean)) AS e
          FROM used JOIN means USING (working, sex, age, family) GROUP BY ALL)
SELECT working, sex, age, family, r::BIGINT AS n, mean, CASE WHEN r > 1 THEN sqrt(r / (r - 1) * sum(e * e)) / total END AS error
FROM apart JOIN means USING (working, sex, age, family) GROUP BY working, sex, age, family, r, mean, total
"""
_USED = """
used AS (SELECT working, sex, age, respondent_id, tufinlwgt AS w, family, hours
         FROM (UNPIVOT (SELECT * FROM summary WHERE tufinlwgt > 0 AND isfinite(tufinlwgt))
               ON primaryNeeds, work, other INTO NAME family VALUE hours) WHERE NOT isnan(hours))
"""
_STORED_ESTIMATES = _SUMMARY + "," + _USED + _ESTIMATES

GROUPED_MEANS_ERRORS = f"""
SELECT working, sex, age, family, n AS n_respondents, round(mean, 6) AS mean_hours, round(error, 6) AS std_error
FROM ({_STORED_ESTIMATES})
"""

# The same estimates from the current row of each respondent in the landed lines.
_LANDED_ESTIMATES = f"""
WITH parts AS (SELECT respondent_id, f.name AS column_name, f.value AS value
               FROM (SELECT respondent_id, unnest(fields) AS f FROM ({RESPONDENT_LATEST}))),
people AS (SELECT respondent_id, max(value) FILTER (column_name = 'telfs') AS telfs,
                  max(value) FILTER (column_name = 'tesex') AS tesex, max(value) FILTER (column_name = 'teage') AS teage,
                  max(value) FILTER (column_name = 'tufinlwgt') AS tufinlwgt,
                  sum(value) FILTER (family = 'primaryNeeds') / 60 AS primaryNeeds,
                  sum(value) FILTER (family = 'work') / 60 AS work, sum(value) FILTER (family = 'other') / 60 AS other
           FROM (SELECT *, {_FAMILY_OF_COLUMN} AS family FROM parts) GROUP BY respondent_id),
summary AS (SELECT *, CASE WHEN telfs IN (1, 2) THEN 'working' ELSE 'not working' END AS working,
                   CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
                   CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age
            FROM people WHERE telfs <= 4),{_USED}{_ESTIMATES}
"""

SURVEY_WAVE_CHANGES = f"""
SELECT working, sex, age, family, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after, round(b.mean, 6) AS mean_before,
       round(a.mean, 6) AS mean_after, round(a.mean - b.mean, 6) AS change, round(sqrt(b.error ** 2 + a.error ** 2), 6) AS std_error
FROM ({_STORED_ESTIMATES}) b FULL JOIN ({_LANDED_ESTIMATES}) a USING (working, sex, age, family)
"""

IMPLAUSIBLE_DIARIES = _LINES + """,
minutes AS (SELECT line_id, file_name, line_no, fields[1] AS respondent_id, i, names[i] AS name, CAST(fields[i] AS DOUBLE) AS m
            FROM (SELECT *, unnest(range(2, len(fields) + 1)) AS i FROM v WHERE kind = 'data' AND reason IS NULL))
SELECT file_name, line_no, respondent_id,
       coalesce(round(sum(m) FILTER (regexp_full_match(name, 't[0-9]{6}')), 2), 0) AS total_minutes,
       coalesce(list(name ORDER BY i) FILTER (regexp_full_match(name, 't[0-9]{6}') AND m NOT BETWEEN 0 AND 1440), []) AS bad_activities
FROM minutes GROUP BY line_id, file_name, line_no, respondent_id HAVING total_minutes <> 1440 OR len(bad_activities) > 0
"""

RESPONDENT_HISTORY = RESPONDENT_LATEST[:RESPONDENT_LATEST.index("SELECT respondent_id, file_name")] + """,
one AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY respondent_id, landed_at
                                                      ORDER BY file_name DESC, line_no DESC, line_id DESC) = 1)
SELECT respondent_id, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, file_name, line_no, fields,
       fields <> lag(fields) OVER w AS changed
FROM one WINDOW w AS (PARTITION BY respondent_id ORDER BY landed_at)
"""
