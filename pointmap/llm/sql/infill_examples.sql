WITH draws AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || coalesce(doc_id::VARCHAR, '')) AS digest
    FROM documents),
cuts AS (
    SELECT *, ('0x' || digest[1:8])::BIGINT % (n + 1) AS a, ('0x' || digest[9:16])::BIGINT % (n + 1) AS b,
           CASE WHEN n = 0 OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>')
                     OR ('0x' || digest[17:24])::BIGINT % 100 >= 90 THEN 'plain'
                WHEN ('0x' || digest[25:32])::BIGINT % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM draws),
parts AS (
    SELECT *, substring(text, 1, least(a, b)) AS prefix, substring(text, least(a, b) + 1, abs(a - b)) AS middle,
           substring(text, greatest(a, b) + 1) AS suffix FROM cuts)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN least(a, b) END AS prefix_chars, CASE WHEN form <> 'plain' THEN abs(a - b) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
