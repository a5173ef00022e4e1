-- One provider request per station for the 2024-06-15 run: D+1 to D+3.
SELECT geo_id, gtp,
       array_to_string(list_transform(
         ['HRES_10U_FRCST_GEOOBJ', 'HRES_10V_FRCST_GEOOBJ', 'HRES_DEWP_FRCST_GEOOBJ', 'HRES_TEMP_FRCST_GEOOBJ',
          'HRES_CAPE_FRCST_GEOOBJ', 'HRES_CDIR_FRCST_GEOOBJ', 'HRES_CP_FRCST_GEOOBJ', 'HRES_DSRP_FRCST_GEOOBJ',
          'HRES_E_FRCST_GEOOBJ', 'HRES_FDIR_FRCST_GEOOBJ', 'HRES_HCC_FRCST_GEOOBJ', 'HRES_I10FG_FRCST_GEOOBJ',
          'HRES_ILSPF_FRCST_GEOOBJ', 'HRES_LCC_FRCST_GEOOBJ', 'HRES_LSP_FRCST_GEOOBJ', 'HRES_LSPF_FRCST_GEOOBJ',
          'HRES_MCC_FRCST_GEOOBJ', 'HRES_MSL_FRCST_GEOOBJ', 'HRES_PEV_FRCST_GEOOBJ', 'HRES_PTYPE_FRCST_GEOOBJ',
          'HRES_RSN_FRCST_GEOOBJ', 'HRES_SD_FRCST_GEOOBJ', 'HRES_SF_FRCST_GEOOBJ', 'HRES_SKT_FRCST_GEOOBJ',
          'HRES_SP_FRCST_GEOOBJ', 'HRES_SSR_FRCST_GEOOBJ', 'HRES_SSRC_FRCST_GEOOBJ', 'HRES_SSRD_FRCST_GEOOBJ',
          'HRES_SSRDC_FRCST_GEOOBJ', 'HRES_STR_FRCST_GEOOBJ', 'HRES_STRC_FRCST_GEOOBJ', 'HRES_STRDC_FRCST_GEOOBJ',
          'HRES_SUND_FRCST_GEOOBJ', 'HRES_TCC_FRCST_GEOOBJ', 'HRES_TCW_FRCST_GEOOBJ', 'HRES_TCWV_FRCST_GEOOBJ',
          'HRES_PREC_FRCST_GEOOBJ', 'HRES_TPRATE_FRCST_GEOOBJ', 'HRES_UVB_FRCST_GEOOBJ', 'HRES_VIS_FRCST_GEOOBJ',
          'HRES_100U_FRCST_GEOOBJ', 'HRES_100V_FRCST_GEOOBJ', 'HRES_100S_FRCST_GEOOBJ', 'HRES_100A_FRCST_GEOOBJ',
          'HRES_10S_FRCST_GEOOBJ', 'HRES_10A_FRCST_GEOOBJ'],
         lambda p: p || '_' || CAST(geo_id AS VARCHAR)), ',') AS series,
       '16.06.2024' AS date_from, '18.06.2024' AS date_to, 'hour' AS step
FROM stations
