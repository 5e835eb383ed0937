-- uses: named_cells
SELECT *
FROM named_cells
PIVOT (max(cell) FOR column_name IN (
    'tanggal', 'toko', 'nama_kampanye', 'id_campaign', 'id_produk', 'jenis_materi_iklan', 'judul_video',
    'id_video', 'waktu_posting', 'akun_tiktok', 'status', 'jenis_otorisasi', 'biaya', 'pesanan_sku',
    'biaya_per_pesanan', 'pendapatan_kotor', 'roi', 'impresi_iklan_produk', 'jumlah_klik_iklan_produk',
    'tingkat_klik_iklan_produk', 'rasio_konversi_iklan', 'rasio_tayang_video_iklan_2_detik',
    'rasio_tayang_video_iklan_6_detik', 'rasio_tayang_video_iklan_25', 'rasio_tayang_video_iklan_50',
    'rasio_tayang_video_iklan_75', 'rasio_tayang_video_iklan_100', 'mata_uang'
))
