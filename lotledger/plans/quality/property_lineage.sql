WITH RECURSIVE accounts AS (SELECT DISTINCT pid, folio FROM tax_report WHERE pid IS NOT NULL),
links AS (SELECT DISTINCT a.pid, b.pid AS other FROM accounts a JOIN accounts b USING (folio)),
reached(pid, other) AS (
    SELECT pid, pid FROM accounts
    UNION SELECT reached.pid, links.other FROM reached JOIN links ON links.pid = reached.other
),
members AS (SELECT pid, min(other) AS lineage_pid FROM reached GROUP BY pid),
sizes AS (
    SELECT lineage_pid, count(DISTINCT pid) AS n_pids, count(DISTINCT folio) AS n_folios
    FROM members JOIN accounts USING (pid)
    GROUP BY lineage_pid
)
SELECT pid, lineage_pid, n_pids, n_folios FROM members JOIN sizes USING (lineage_pid)
