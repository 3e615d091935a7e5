WITH tidy AS (
    SELECT * REPLACE (
        array_to_string([upper(w[1]) || lower(w[2:])
            FOR w IN regexp_extract_all(type_of_travel, '[^ \t\n\v\f\r]+')], ' ') AS type_of_travel,
        array_to_string([upper(w[1]) || lower(w[2:])
            FOR w IN regexp_extract_all(satisfaction, '[^ \t\n\v\f\r]+')], ' ') AS satisfaction)
    FROM airline_surveys
), answers AS (
    SELECT * REPLACE (
        CASE satisfaction WHEN 'Satisfied' THEN 'Yes' WHEN 'Neutral Or Dissatisfied' THEN 'No' END AS satisfaction)
    FROM tidy
), counts AS (
    SELECT coalesce(type_of_travel, '(missing)') AS type_of_travel,
        count(*) FILTER (satisfaction = 'Yes' AND online_boarding >= 4) AS tp,
        count(*) FILTER (satisfaction = 'No' AND online_boarding >= 4) AS fp,
        count(*) FILTER (satisfaction = 'Yes' AND online_boarding < 4) AS fn,
        count(*) FILTER (satisfaction = 'No' AND online_boarding < 4) AS tn,
        count(*) AS n, ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance
    FROM answers WHERE satisfaction IS NOT NULL AND online_boarding IS NOT NULL GROUP BY 1
)
SELECT * EXCLUDE (n, chance), (tp + tn) / n AS accuracy, (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
    tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
    (tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc,
    sensitivity + specificity - 1 AS j_index, (sensitivity + specificity) / 2 AS bal_accuracy,
    (tp + fp) / n AS detection_prevalence, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM counts
