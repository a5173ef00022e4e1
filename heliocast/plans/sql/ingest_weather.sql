-- The ingest batch of today's responses: decoded, stamped, zero-filled,
-- copied to alias sites hour by hour in rule order, one row per site-hour.
WITH RECURSIVE src AS (
  SELECT geo_id, fetched_at, CAST(body AS JSON) AS doc FROM weather_payloads
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_type(CAST(body AS JSON), '$.data') = 'ARRAY'
), elems AS (
  SELECT geo_id, fetched_at,
         unnest(CAST(json_extract(doc, '$.data') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(doc, '$.data') AS JSON[]), 1) AS idx
  FROM src
), checked AS (
  SELECT *,
         coalesce(json_type(e) = 'ARRAY' AND json_array_length(e) = 47
           AND json_type(e, '$[0]') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(e, '$[0]'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
           AND try_strptime(json_extract_string(e, '$[0]'), '%Y-%m-%d %H:%M') IS NOT NULL
           AND json_type(e, '$[1]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[2]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[3]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[4]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[5]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[6]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[7]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[8]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[9]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[10]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[11]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[12]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[13]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[14]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[15]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[16]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[17]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[18]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[19]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[20]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[21]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[22]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[23]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[24]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[25]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[26]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[27]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[28]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[29]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[30]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[31]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[32]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[33]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[34]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[35]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[36]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[37]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[38]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[39]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[40]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[41]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[42]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[43]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[44]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[45]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(e, '$[46]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), false) AS ok
  FROM elems
), bad AS (
  SELECT DISTINCT geo_id, fetched_at FROM checked WHERE NOT ok
), decoded AS (
  SELECT c.geo_id, c.fetched_at, c.idx,
         CAST(strptime(json_extract_string(e, '$[0]'), '%Y-%m-%d %H:%M') AS TIMESTAMP) AS datetime_msc,
       CAST(json_extract(e, '$[1]') AS DOUBLE) AS HRES_10U_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[2]') AS DOUBLE) AS HRES_10V_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[3]') AS DOUBLE) AS HRES_DEWP_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[4]') AS DOUBLE) AS HRES_TEMP_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[5]') AS DOUBLE) AS HRES_CAPE_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[6]') AS DOUBLE) AS HRES_CDIR_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[7]') AS DOUBLE) AS HRES_CP_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[8]') AS DOUBLE) AS HRES_DSRP_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[9]') AS DOUBLE) AS HRES_E_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[10]') AS DOUBLE) AS HRES_FDIR_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[11]') AS DOUBLE) AS HRES_HCC_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[12]') AS DOUBLE) AS HRES_I10FG_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[13]') AS DOUBLE) AS HRES_ILSPF_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[14]') AS DOUBLE) AS HRES_LCC_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[15]') AS DOUBLE) AS HRES_LSP_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[16]') AS DOUBLE) AS HRES_LSPF_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[17]') AS DOUBLE) AS HRES_MCC_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[18]') AS DOUBLE) AS HRES_MSL_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[19]') AS DOUBLE) AS HRES_PEV_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[20]') AS DOUBLE) AS HRES_PTYPE_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[21]') AS DOUBLE) AS HRES_RSN_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[22]') AS DOUBLE) AS HRES_SD_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[23]') AS DOUBLE) AS HRES_SF_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[24]') AS DOUBLE) AS HRES_SKT_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[25]') AS DOUBLE) AS HRES_SP_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[26]') AS DOUBLE) AS HRES_SSR_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[27]') AS DOUBLE) AS HRES_SSRC_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[28]') AS DOUBLE) AS HRES_SSRD_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[29]') AS DOUBLE) AS HRES_SSRDC_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[30]') AS DOUBLE) AS HRES_STR_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[31]') AS DOUBLE) AS HRES_STRC_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[32]') AS DOUBLE) AS HRES_STRDC_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[33]') AS DOUBLE) AS HRES_SUND_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[34]') AS DOUBLE) AS HRES_TCC_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[35]') AS DOUBLE) AS HRES_TCW_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[36]') AS DOUBLE) AS HRES_TCWV_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[37]') AS DOUBLE) AS HRES_PREC_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[38]') AS DOUBLE) AS HRES_TPRATE_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[39]') AS DOUBLE) AS HRES_UVB_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[40]') AS DOUBLE) AS HRES_VIS_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[41]') AS DOUBLE) AS HRES_100U_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[42]') AS DOUBLE) AS HRES_100V_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[43]') AS DOUBLE) AS HRES_100S_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[44]') AS DOUBLE) AS HRES_100A_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[45]') AS DOUBLE) AS HRES_10S_FRCST_GEOOBJ,
       CAST(json_extract(e, '$[46]') AS DOUBLE) AS HRES_10A_FRCST_GEOOBJ
  FROM checked c ANTI JOIN bad b ON b.geo_id = c.geo_id AND b.fetched_at = c.fetched_at
), stamped AS (
  SELECT s.gtp, d.datetime_msc, d.fetched_at AS loadtime, d.idx, d.geo_id, coalesce(d.HRES_10U_FRCST_GEOOBJ, 0.0) AS HRES_10U_FRCST_GEOOBJ, coalesce(d.HRES_10V_FRCST_GEOOBJ, 0.0) AS HRES_10V_FRCST_GEOOBJ, coalesce(d.HRES_DEWP_FRCST_GEOOBJ, 0.0) AS HRES_DEWP_FRCST_GEOOBJ, coalesce(d.HRES_TEMP_FRCST_GEOOBJ, 0.0) AS HRES_TEMP_FRCST_GEOOBJ, coalesce(d.HRES_CAPE_FRCST_GEOOBJ, 0.0) AS HRES_CAPE_FRCST_GEOOBJ, coalesce(d.HRES_CDIR_FRCST_GEOOBJ, 0.0) AS HRES_CDIR_FRCST_GEOOBJ, coalesce(d.HRES_CP_FRCST_GEOOBJ, 0.0) AS HRES_CP_FRCST_GEOOBJ, coalesce(d.HRES_DSRP_FRCST_GEOOBJ, 0.0) AS HRES_DSRP_FRCST_GEOOBJ, coalesce(d.HRES_E_FRCST_GEOOBJ, 0.0) AS HRES_E_FRCST_GEOOBJ, coalesce(d.HRES_FDIR_FRCST_GEOOBJ, 0.0) AS HRES_FDIR_FRCST_GEOOBJ, coalesce(d.HRES_HCC_FRCST_GEOOBJ, 0.0) AS HRES_HCC_FRCST_GEOOBJ, coalesce(d.HRES_I10FG_FRCST_GEOOBJ, 0.0) AS HRES_I10FG_FRCST_GEOOBJ, coalesce(d.HRES_ILSPF_FRCST_GEOOBJ, 0.0) AS HRES_ILSPF_FRCST_GEOOBJ, coalesce(d.HRES_LCC_FRCST_GEOOBJ, 0.0) AS HRES_LCC_FRCST_GEOOBJ, coalesce(d.HRES_LSP_FRCST_GEOOBJ, 0.0) AS HRES_LSP_FRCST_GEOOBJ, coalesce(d.HRES_LSPF_FRCST_GEOOBJ, 0.0) AS HRES_LSPF_FRCST_GEOOBJ, coalesce(d.HRES_MCC_FRCST_GEOOBJ, 0.0) AS HRES_MCC_FRCST_GEOOBJ, coalesce(d.HRES_MSL_FRCST_GEOOBJ, 0.0) AS HRES_MSL_FRCST_GEOOBJ, coalesce(d.HRES_PEV_FRCST_GEOOBJ, 0.0) AS HRES_PEV_FRCST_GEOOBJ, coalesce(d.HRES_PTYPE_FRCST_GEOOBJ, 0.0) AS HRES_PTYPE_FRCST_GEOOBJ, coalesce(d.HRES_RSN_FRCST_GEOOBJ, 0.0) AS HRES_RSN_FRCST_GEOOBJ, coalesce(d.HRES_SD_FRCST_GEOOBJ, 0.0) AS HRES_SD_FRCST_GEOOBJ, coalesce(d.HRES_SF_FRCST_GEOOBJ, 0.0) AS HRES_SF_FRCST_GEOOBJ, coalesce(d.HRES_SKT_FRCST_GEOOBJ, 0.0) AS HRES_SKT_FRCST_GEOOBJ, coalesce(d.HRES_SP_FRCST_GEOOBJ, 0.0) AS HRES_SP_FRCST_GEOOBJ, coalesce(d.HRES_SSR_FRCST_GEOOBJ, 0.0) AS HRES_SSR_FRCST_GEOOBJ, coalesce(d.HRES_SSRC_FRCST_GEOOBJ, 0.0) AS HRES_SSRC_FRCST_GEOOBJ, coalesce(d.HRES_SSRD_FRCST_GEOOBJ, 0.0) AS HRES_SSRD_FRCST_GEOOBJ, coalesce(d.HRES_SSRDC_FRCST_GEOOBJ, 0.0) AS HRES_SSRDC_FRCST_GEOOBJ, coalesce(d.HRES_STR_FRCST_GEOOBJ, 0.0) AS HRES_STR_FRCST_GEOOBJ, coalesce(d.HRES_STRC_FRCST_GEOOBJ, 0.0) AS HRES_STRC_FRCST_GEOOBJ, coalesce(d.HRES_STRDC_FRCST_GEOOBJ, 0.0) AS HRES_STRDC_FRCST_GEOOBJ, coalesce(d.HRES_SUND_FRCST_GEOOBJ, 0.0) AS HRES_SUND_FRCST_GEOOBJ, coalesce(d.HRES_TCC_FRCST_GEOOBJ, 0.0) AS HRES_TCC_FRCST_GEOOBJ, coalesce(d.HRES_TCW_FRCST_GEOOBJ, 0.0) AS HRES_TCW_FRCST_GEOOBJ, coalesce(d.HRES_TCWV_FRCST_GEOOBJ, 0.0) AS HRES_TCWV_FRCST_GEOOBJ, coalesce(d.HRES_PREC_FRCST_GEOOBJ, 0.0) AS HRES_PREC_FRCST_GEOOBJ, coalesce(d.HRES_TPRATE_FRCST_GEOOBJ, 0.0) AS HRES_TPRATE_FRCST_GEOOBJ, coalesce(d.HRES_UVB_FRCST_GEOOBJ, 0.0) AS HRES_UVB_FRCST_GEOOBJ, coalesce(d.HRES_VIS_FRCST_GEOOBJ, 0.0) AS HRES_VIS_FRCST_GEOOBJ, coalesce(d.HRES_100U_FRCST_GEOOBJ, 0.0) AS HRES_100U_FRCST_GEOOBJ, coalesce(d.HRES_100V_FRCST_GEOOBJ, 0.0) AS HRES_100V_FRCST_GEOOBJ, coalesce(d.HRES_100S_FRCST_GEOOBJ, 0.0) AS HRES_100S_FRCST_GEOOBJ, coalesce(d.HRES_100A_FRCST_GEOOBJ, 0.0) AS HRES_100A_FRCST_GEOOBJ, coalesce(d.HRES_10S_FRCST_GEOOBJ, 0.0) AS HRES_10S_FRCST_GEOOBJ, coalesce(d.HRES_10A_FRCST_GEOOBJ, 0.0) AS HRES_10A_FRCST_GEOOBJ
  FROM decoded d JOIN stations s ON s.geo_id = d.geo_id
), own AS (
  SELECT * FROM stamped
  QUALIFY row_number() OVER (PARTITION BY gtp, datetime_msc
                             ORDER BY loadtime DESC, idx DESC, geo_id DESC) = 1
), holders AS (
  SELECT DISTINCT gtp, datetime_msc FROM own
), rules AS (
  SELECT DISTINCT rule_no, source_gtp, target_gtp FROM site_aliases
), steps AS (
  SELECT rule_no, CAST(row_number() OVER (ORDER BY rule_no) AS BIGINT) AS k
  FROM (SELECT DISTINCT rule_no FROM rules)
), ranked AS (
  SELECT r.*, s.k FROM rules r JOIN steps s USING (rule_no)
), state AS (
  SELECT CAST(0 AS BIGINT) AS k, datetime_msc, gtp AS site, gtp AS origin, -1 AS setby FROM holders
  UNION ALL
  SELECT k + 1, datetime_msc, site, origin, setby FROM (
    SELECT s.k, s.datetime_msc, c.site, c.origin, c.setby, 
           row_number() OVER (PARTITION BY s.datetime_msc, c.site ORDER BY c.prio DESC) AS rn
    FROM (
      SELECT s.k, s.datetime_msc, unnest(CASE WHEN r.target_gtp IS NULL
                      THEN [{'site': s.site, 'origin': s.origin, 'setby': s.setby, 'prio': 0}]
                      ELSE [{'site': s.site, 'origin': s.origin, 'setby': s.setby, 'prio': 0},
                            {'site': r.target_gtp, 'origin': s.origin, 'setby': r.rule_no, 'prio': 1}] END) AS c
      FROM state s LEFT JOIN ranked r ON r.k = s.k + 1 AND r.source_gtp = s.site
      WHERE s.k < (SELECT coalesce(max(k), 0) FROM steps)
    ) s
  ) WHERE rn = 1
), final AS (
  SELECT datetime_msc, site, origin, setby FROM state WHERE k = (SELECT coalesce(max(k), 0) FROM steps)
), batch AS (
  SELECT f.site AS gtp, o.datetime_msc, o.loadtime, o.HRES_10U_FRCST_GEOOBJ, o.HRES_10V_FRCST_GEOOBJ, o.HRES_DEWP_FRCST_GEOOBJ, o.HRES_TEMP_FRCST_GEOOBJ, o.HRES_CAPE_FRCST_GEOOBJ, o.HRES_CDIR_FRCST_GEOOBJ, o.HRES_CP_FRCST_GEOOBJ, o.HRES_DSRP_FRCST_GEOOBJ, o.HRES_E_FRCST_GEOOBJ, o.HRES_FDIR_FRCST_GEOOBJ, o.HRES_HCC_FRCST_GEOOBJ, o.HRES_I10FG_FRCST_GEOOBJ, o.HRES_ILSPF_FRCST_GEOOBJ, o.HRES_LCC_FRCST_GEOOBJ, o.HRES_LSP_FRCST_GEOOBJ, o.HRES_LSPF_FRCST_GEOOBJ, o.HRES_MCC_FRCST_GEOOBJ, o.HRES_MSL_FRCST_GEOOBJ, o.HRES_PEV_FRCST_GEOOBJ, o.HRES_PTYPE_FRCST_GEOOBJ, o.HRES_RSN_FRCST_GEOOBJ, o.HRES_SD_FRCST_GEOOBJ, o.HRES_SF_FRCST_GEOOBJ, o.HRES_SKT_FRCST_GEOOBJ, o.HRES_SP_FRCST_GEOOBJ, o.HRES_SSR_FRCST_GEOOBJ, o.HRES_SSRC_FRCST_GEOOBJ, o.HRES_SSRD_FRCST_GEOOBJ, o.HRES_SSRDC_FRCST_GEOOBJ, o.HRES_STR_FRCST_GEOOBJ, o.HRES_STRC_FRCST_GEOOBJ, o.HRES_STRDC_FRCST_GEOOBJ, o.HRES_SUND_FRCST_GEOOBJ, o.HRES_TCC_FRCST_GEOOBJ, o.HRES_TCW_FRCST_GEOOBJ, o.HRES_TCWV_FRCST_GEOOBJ, o.HRES_PREC_FRCST_GEOOBJ, o.HRES_TPRATE_FRCST_GEOOBJ, o.HRES_UVB_FRCST_GEOOBJ, o.HRES_VIS_FRCST_GEOOBJ, o.HRES_100U_FRCST_GEOOBJ, o.HRES_100V_FRCST_GEOOBJ, o.HRES_100S_FRCST_GEOOBJ, o.HRES_100A_FRCST_GEOOBJ, o.HRES_10S_FRCST_GEOOBJ, o.HRES_10A_FRCST_GEOOBJ
  FROM final f JOIN own o ON o.gtp = f.origin AND o.datetime_msc = f.datetime_msc
)
SELECT * FROM batch
