-- Hourly rows of every provider response that decodes: a JSON object whose
-- data member is an array of rows of a 'yyyy-MM-dd HH:mm' time and 46
-- numbers or nulls.  One failing row rejects the whole response.
WITH src AS (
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
)
SELECT * EXCLUDE (idx) FROM decoded
